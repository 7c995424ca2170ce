"""Brute-force reference implementations of the reports, computed from (doc_id, text) rows."""

import hashlib
import re
from collections import defaultdict

import xxhash
from sentencepiece import SentencePieceProcessor

from bequestry.llm.pieces import default_model_path

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _doc_id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    for normalized_text, members in groups.items():
        members.sort(key=lambda member: (-member[1], _doc_id_sort_key(member[0])))
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, sha256(
                normalized_text
            )


def fingerprint(text: str | None) -> int:
    words = re.findall(_WORD_PATTERN, _ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hash_bits)),
        2,
    )


def hamming_groups(values, max_distance: int) -> list[set[int]]:
    groups = []
    for value in set(values):
        linked_groups = [
            g
            for g in groups
            if any(((value ^ v) % 2**64).bit_count() <= max_distance for v in g)
        ]
        groups = [group for group in groups if group not in linked_groups] + [
            {value}.union(*linked_groups)
        ]
    return groups


def near_duplicates(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    for group in hamming_groups([value for _, value in fingerprints], 3):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min((doc_id for doc_id, _ in members), key=_doc_id_sort_key)
        yield from ((doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members)


def removed_bytes(rows, window: int) -> dict[tuple, bytearray]:
    """Return a mask for each distinct row in which 1 marks a removed byte."""
    seen, masks = set(), {}
    for row in sorted(set(rows), key=lambda row: _doc_id_sort_key(row[0])):
        data = (row[1] or "").encode()
        masks[row] = mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                mask[i : i + window] = b"\1" * window
            seen.add(data[i : i + window])
    return masks


def repeated_bytes(rows, window: int = 100):
    masks = removed_bytes(rows, window)
    for doc_id, text in rows:
        data, mask = (text or "").encode(), masks[doc_id, text]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        yield doc_id, len(data), sum(mask), len(re.findall(b"\1+", mask)), sha256(
            kept_bytes
        )


def repeated_words(rows, window: int = 50):
    tokenized_rows = [
        (doc_id, re.findall(_WORD_PATTERN, text or "")) for doc_id, text in rows
    ]
    min_id_by_ngram = {}
    for doc_id, words in sorted(
        tokenized_rows, key=lambda row: _doc_id_sort_key(row[0])
    ):
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if min_id_by_ngram.setdefault(
                " ".join(words[i : i + window]), _doc_id_sort_key(doc_id)
            ) < _doc_id_sort_key(doc_id):
                removed_positions.update(range(i, i + window))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), sha256(kept_text)


def token_counts(rows):
    tokenizer = SentencePieceProcessor(model_file=default_model_path())
    for doc_id, text in rows:
        count = len(tokenizer.encode(text or ""))
        yield doc_id, len((text or "").encode()), count, count > 4096


def contamination(rows, benchmark_items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for i in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[i : i + 10]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[words[i : i + size]] - {None}
        ids_digest = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(words), len(hit_positions), len(
            matched_ids
        ), ids_digest, bool(hit_positions)


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(digits):
        luhn_sum = sum(
            sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: is_valid_card(extract_digits(m))),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def personal_data(rows):
    for doc_id, text in rows:
        spans = find_pii_spans(text or "")
        counts = map(
            [span[0] for span in spans].count, ("email", "ip", "card", "phone")
        )
        yield doc_id, *counts, sha256(
            ",".join(":".join(map(str, span)) for span in spans)
        )
