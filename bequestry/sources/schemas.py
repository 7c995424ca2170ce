"""Declared schemas for the donor tables. The first column of each table is its record ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

_TEXT = StringType()
_COUNT = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_MONEY = DecimalType(18, 2)

# A source column may have any type in the same family as its declared type; it is cast on read.
_TYPE_FAMILIES = (
    (StringType, VarcharType, CharType),
    (NumericType,),
    (DateType, TimestampType, TimestampNTZType),
)


class SourceError(ValueError):
    """Raised when a source table is missing or does not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


YEARLY_GIFT_COUNTS = tuple(f"gifts_year_{years_ago}" for years_ago in range(6))

ACCOUNT_COLUMN_TYPES = {
    "account_type": _TEXT,
    "rolling_status": _TEXT,
    "partner_status": _TEXT,
    "sponsor_status": _TEXT,
    "family_foundation": _TEXT,
    "years_donated": _TEXT,
    "consecutive_years": _COUNT,
    "first_close_date": _DATE,
    "last_close_date": _DATE,
    "closed_gift_count": _COUNT,
    **dict.fromkeys(YEARLY_GIFT_COUNTS, _COUNT),
    "billing_street": _TEXT,
    "billing_city": _TEXT,
    "billing_state_code": _TEXT,
    "billing_postal_code": _TEXT,
    "billing_country_code": _TEXT,
}

SCHEMAS = {
    "accounts": _build_schema(account_id=_TEXT, **ACCOUNT_COLUMN_TYPES),
    "contacts": _build_schema(
        contact_id=_TEXT,
        account_id=_TEXT,
        phone=_TEXT,
        email=_TEXT,
        alumni=_TEXT,
        prayer_partner=_TEXT,
        business_owner=_TEXT,
        mailing_street=_TEXT,
        mailing_city=_TEXT,
        mailing_state=_TEXT,
        mailing_postal_code=_TEXT,
        mailing_country=_TEXT,
    ),
    "opportunities": _build_schema(
        opportunity_id=_TEXT,
        account_id=_TEXT,
        gift_type=_TEXT,
        stage_name=_TEXT,
        amount=_MONEY,
        close_date=_DATE,
        created_at=_TIMESTAMP,
        loaded_at=_TIMESTAMP,
    ),
    "affiliations": _build_schema(
        affiliation_id=_TEXT,
        contact_id=_TEXT,
        organization_id=_TEXT,
        record_type_id=_TEXT,
        title=_TEXT,
        affiliation_status=_TEXT,
    ),
    "programs": _build_schema(
        program_id=_TEXT,
        program_name=_TEXT,
        program_type=_TEXT,
        record_type_id=_TEXT,
    ),
    "memberships": _build_schema(
        membership_id=_TEXT,
        contact_id=_TEXT,
        program_id=_TEXT,
        member_role=_TEXT,
        start_date=_DATE,
        end_date=_DATE,
    ),
    "submissions": _build_schema(
        submission_id=_TEXT,
        contact_id=_TEXT,
        bequest_answer=_TEXT,
        reviewed_intent=_TEXT,
        submitted_at=_TIMESTAMP,
        loaded_at=_TIMESTAMP,
    ),
    "account_updates": _build_schema(
        update_id=LongType(),
        account_id=_TEXT,
        change_type=_TEXT,
        changed_at=_TIMESTAMP,
        loaded_at=_TIMESTAMP,
        **ACCOUNT_COLUMN_TYPES,
    ),
}

# The seven tables used for scoring. The eighth, account_updates, is the change feed for accounts.
SCORING_TABLES = tuple(name for name in SCHEMAS if name != "account_updates")


def record_id(table: str) -> str:
    return SCHEMAS[table].names[0]


def conform_to_schema(
    table: str, df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Select and cast the table's declared columns, or raise ``SourceError`` listing mismatches.

    ``schema`` overrides the declared schema when the source provides only a subset of the columns.
    """
    expected_schema = schema or SCHEMAS[table]
    if df.schema == expected_schema:
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_type, field.dataType):
            expected = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected}"
            )
    if errors:
        raise SourceError(f"table {table}: {'; '.join(errors)}")
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in expected_schema]
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _TYPE_FAMILIES
    )
