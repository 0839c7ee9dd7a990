"""Feed readers, declared feed schemas and table sinks."""

from starloom.sources.feeds import (FEED_SCHEMAS, FEEDS, MAIN_ARRAY, before,
                                    distinct_documents, read_feed, read_json_feed)
from starloom.sources.tables import (DuplicateKeys, SchemaMismatch, TableStore,
                                     check_unique_keys, conform, replace_table)

__all__ = [
    "FEED_SCHEMAS", "FEEDS", "MAIN_ARRAY", "before", "distinct_documents", "read_feed",
    "read_json_feed", "DuplicateKeys", "SchemaMismatch", "TableStore", "check_unique_keys",
    "conform", "replace_table",
]
