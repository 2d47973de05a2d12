"""Reading a library's tables and writing results."""

from carrel.sources.library import Library
from carrel.sources.output import Output
from carrel.sources.versioned import VersionedTable

__all__ = ["Library", "Output", "VersionedTable"]
