"""Read donor tables from files, a catalog or a database, enforcing their declared schemas."""

from bequestry.sources.data import DonorData, Source, open_source
from bequestry.sources.schemas import SourceError

__all__ = ["DonorData", "Source", "SourceError", "open_source"]
