"""Read the headerless files delivered by sites into a DataFrame of numbered lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from riskloom.operators.numbering import number_within
from riskloom.operators.skew import hot_groups
from riskloom.session import materialize
from riskloom.sources.files import HadoopDirectory

log = logging.getLogger(__name__)


def read_delivery(
    spark: SparkSession, input_dir: str, default_site: str = "unknown"
) -> DataFrame:
    """Recursively read the files under ``input_dir`` into the ``source_lines`` schema.

    ``file_name`` is the path relative to ``input_dir``. ``site_code`` is the first subdirectory in that path, or
    ``default_site`` if there is none, and ``sent_at`` is the modification time. Large files are read in parallel
    splits. Spark skips files and directories whose names start with ``_`` or ``.``, so a warning is logged for each.
    """
    for path in HadoopDirectory(spark, input_dir).hidden_paths():
        log.warning(
            "Skipping %s because of the first character of its name. Rename it to have it loaded.",
            path,
        )
    prefix = HadoopDirectory(spark, input_dir).absolute_path().rstrip("/") + "/"
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    lines = materialize(
        spark.read.schema("line_text string")
        .text(str(input_dir), recursiveFileLookup=True)
        .select(
            substr(path, lit(len(prefix) + 1)).alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read_order"),
            "line_text",
            col("_metadata.file_modification_time").alias("sent_at"),
        )
    )
    site = when(
        col("file_name").contains("/"), substring_index("file_name", "/", 1)
    ).otherwise(default_site)
    skewed_files = hot_groups(lines.groupBy("file_name").count())
    numbered_lines = number_within(
        lines, ["file_name"], ["split_start", "read_order"], "line_no", skewed_files
    )
    return numbered_lines.select(
        "file_name", "line_no", site.alias("site_code"), "line_text", "sent_at"
    )
