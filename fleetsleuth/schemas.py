"""Declared schemas and column lists of the evidence tables and their results."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw timeline export columns, in export order; every one is text as exported.
TIMELINE_RAW_COLUMNS = [
    "Date", "Time", "Timezone", "MACB", "Source", "SourceType", "Type",
    "User", "Short", "Desc", "Filename", "Inode",
]

TIMELINE_RAW_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TIMELINE_RAW_COLUMNS]
)

# Raw export column -> normalised column name.
TIMELINE_RENAMES = {
    "Timezone": "timezone",
    "MACB": "macb",
    "Source": "source",
    "SourceType": "source_type",
    "Type": "entry_type",
    "User": "user_name",
    "Short": "short_desc",
    "Desc": "description",
    "Filename": "filename",
    "Inode": "inode",
}

TIMELINE_COLUMNS = [
    "host", "src_file", "src_line", "event_ts", "timezone", "macb", "source",
    "source_type", "entry_type", "user_name", "short_desc", "description",
    "filename", "inode",
]

# The fixed 27-column event-log export layout, in file order.
FIXED_LOG_COLUMNS = [
    "Message", "Id", "Version", "Qualifiers", "Level", "Task", "Opcode",
    "Keywords", "RecordId", "ProviderName", "ProviderId", "LogName",
    "ProcessId", "ThreadId", "MachineName", "UserId", "TimeCreated",
    "ActivityId", "RelatedActivityId", "ContainerLog", "MatchedQueryIds",
    "Bookmark", "LevelDisplayName", "OpcodeDisplayName", "TaskDisplayName",
    "KeywordsDisplayNames", "Properties",
]

FIXED_LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FIXED_LOG_COLUMNS])

# Event-viewer exports: the columns we know and the one typed column.
VIEWER_LOG_COLUMNS = ["Level", "Date_and_Time", "Source", "Event_ID", "Task_Category", "Message"]
VIEWER_INT_COLUMNS = {"Event_ID"}

LOG_KEY_COLUMNS = ["export_id", "host", "path", "record_no"]

REPORT_LINE_COLUMNS = ["report_id", "host", "plugin", "path", "line_no", "line"]

PROCESS_STRUCT = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("offset", T.StringType()),
    ]
)
