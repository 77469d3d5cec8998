"""Plain-text exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit


def write_comment_lines(readings: DataFrame, path: str) -> None:
    """Write `<segment id>: <comments>` for each reading to UTF-8 `.txt` files in a new folder."""
    if not path:
        raise ValueError("an output path is required")
    comments = coalesce("comments", lit(""))
    readings.select(concat_ws(": ", "segment_id", comments)).write.text(
        path, compression="none"
    )
