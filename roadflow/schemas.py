"""Feed record layout and schemas of the stored tables."""

from typing import NamedTuple


class FeedField(NamedTuple):
    name: str
    header: str
    type: str


# Feed fields in source order, with their header names.
FEED_FIELDS = (
    FeedField("comments", "_comments", "string"),
    FeedField("direction", "_direction", "string"),
    FeedField("from_street", "_fromst", "string"),
    FeedField("last_update", "_last_updt", "timestamp_ntz"),
    FeedField("segment_length", "_length", "float"),
    FeedField("start_latitude", "_lif_lat", "double"),
    FeedField("end_latitude", "_lit_lat", "double"),
    FeedField("end_longitude", "_lit_lon", "double"),
    FeedField("street_heading", "_strheading", "string"),
    FeedField("to_street", "_tost", "string"),
    FeedField("speed", "_traffic", "int"),
    FeedField("segment_id", "segmentid", "bigint"),
    FeedField("start_longitude", "start_lon", "double"),
    FeedField("street", "street", "string"),
)
FEED_COLUMNS = tuple(field.name for field in FEED_FIELDS)
HEADER_NAMES = tuple(field.header for field in FEED_FIELDS)

# Key columns for a measurement and for its source line, and the sort columns that define
# arrival order.
MEASUREMENT_KEY = ("segment_id", "last_update")
LINE_KEY = ("message_id", "line_no")
ARRIVAL_ORDER = ("publish_time", "message_id", "line_no")

COORDINATES = ("start_latitude", "start_longitude", "end_latitude", "end_longitude")

_REGISTER_TYPES = {
    "segment_id": "bigint",
    "last_update": "timestamp_ntz",
    "speed": "int",
    "street": "string",
    "direction": "string",
    "from_street": "string",
    "to_street": "string",
    "street_heading": "string",
    "segment_length": "float",
    **dict.fromkeys(COORDINATES, "double"),
}
REGISTER_COLUMNS = tuple(_REGISTER_TYPES)

REGISTER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _REGISTER_TYPES.items()
)
READINGS_SCHEMA = f"{REGISTER_SCHEMA}, comments string, message_id string, publish_time timestamp, line_no int"
MESSAGES_SCHEMA = "message_id string, publish_time timestamp, payload string"
DELIVERIES_SCHEMA = "message_id string, arrival_time timestamp"
DELIVERED_MESSAGES_SCHEMA = f"{MESSAGES_SCHEMA}, arrival_time timestamp"
SNAPSHOT_FILES_SCHEMA = "file_name string, modified_time timestamp, file_text string"
ARCHIVE_LINES_SCHEMA = "file_name string, line_text string"
