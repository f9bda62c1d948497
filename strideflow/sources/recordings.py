"""Recording files and their sample lines.

A recording file is *loaded* when it arrived (``landed_at`` is set) and none of
its lines carries a surplus field. Other files are skipped whole, as a reader
of the raw CSV files would skip a file it cannot parse. Lines delivered twice
are exact copies and count once. Channels are bound by name, so the header
order of a recorded file does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.config import BROADCAST_MAX_FILES, CHANNELS, EXPECTED_HEADER, OPTIONAL_COLUMNS
from strideflow.functions.expressions import missing_cells, nan_to_null
from strideflow.operators.ordering import with_ordinal
from strideflow.workspace import shared_dir


class NoFileLoaded(RuntimeError):
    """Raised when not one listed recording file can be loaded."""


def malformed_lines(samples: DataFrame) -> DataFrame:
    """Per file with a surplus line: the first such line and how many there are."""
    bad = samples.where(F.col("surplus").isNotNull()).select("file_id", "line_no")
    return bad.groupBy("file_id").agg(
        F.min("line_no").alias("first_bad_line"),
        F.count_distinct("line_no").alias("bad_lines"))


def file_status(files: DataFrame, samples: DataFrame) -> DataFrame:
    """Every listed file with ``loaded`` and, for a skipped one, the reason."""
    bad = malformed_lines(samples)
    status = files.join(bad, "file_id", "left")
    reason = (F.when(F.col("landed_at").isNull(), F.lit("absent"))
              .when(F.col("first_bad_line").isNotNull(), F.lit("malformed")))
    return status.withColumn("reason", reason).withColumn("loaded", F.col("reason").isNull())


class CheckedFiles:
    """The file list with each file's status, found in one scan of the sample lines.

    The status table is checkpointed, so that the list of skipped files, the number of
    loaded ones and the join with their lines all read the same small table.
    """

    def __init__(self, files: DataFrame, samples: DataFrame):
        shared_dir(files.sparkSession)
        self.status = file_status(files, samples).checkpoint(eager=True)
        self.listed, self.loaded_count = self.status.agg(
            F.count("*"), F.count_if("loaded")).first()

    def require_loaded(self) -> int:
        """The number of loaded files; fail when there is none."""
        if not self.loaded_count:
            raise NoFileLoaded("none of the listed recording files can be loaded")
        return self.loaded_count

    def loaded(self) -> DataFrame:
        """(file_id, subject_id, list_pos), broadcast if the file list is short enough."""
        table = self.status.where("loaded").select("file_id", "subject_id", "list_pos")
        return F.broadcast(table) if self.listed <= BROADCAST_MAX_FILES else table

    def skipped(self) -> DataFrame:
        """Quarantine list: every listed file that is not loaded, and why."""
        return self.status.where(~F.col("loaded")).select(
            "file_id", "file_name", "list_pos", "reason",
            F.when(F.col("reason") == "malformed", F.col("first_bad_line")).alias("first_bad_line"),
            F.when(F.col("reason") == "malformed", F.col("bad_lines"))
            .otherwise(F.lit(0)).cast("long").alias("bad_lines"))


def loaded_files(files: DataFrame, samples: DataFrame) -> DataFrame:
    """(file_id, subject_id, list_pos) of the files whose lines are used."""
    bad = samples.where(F.col("surplus").isNotNull()).select("file_id")
    arrived = files.where(F.col("landed_at").isNotNull())
    return arrived.join(bad, "file_id", "left_anti").select("file_id", "subject_id", "list_pos")


def header_check(files: DataFrame, expected=EXPECTED_HEADER,
                 optional=OPTIONAL_COLUMNS) -> DataFrame:
    """Compare each arrived file's header with the expected column list."""
    expected_arr = F.array(*[F.lit(c) for c in expected])
    required_arr = F.array(*[F.lit(c) for c in expected if c not in optional])
    header = F.col("header")
    missing = F.filter(required_arr, lambda c: ~F.array_contains(header, c))
    extra = F.filter(header, lambda c: ~F.array_contains(expected_arr, c))
    present_in_header_order = F.filter(header, lambda c: F.array_contains(expected_arr, c))
    present_in_expected_order = F.filter(expected_arr, lambda c: F.array_contains(header, c))
    out = files.where(header.isNotNull()).select(
        "file_id",
        F.array_contains(header, "timestamp").alias("has_timestamp"),
        missing.alias("missing"), extra.alias("extra"),
        (present_in_header_order != present_in_expected_order).alias("reordered"))
    return out.withColumn("usable", F.size("missing") == 0)


def file_line_counts(files: DataFrame, samples: DataFrame) -> DataFrame:
    """Per listed file: distinct lines, extra deliveries, missing cells, loaded."""
    per_line = samples.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.first(missing_cells(CHANNELS)).alias("missing"),
        F.max(F.col("surplus").isNotNull()).alias("has_surplus"))
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("copies"),
        F.sum("missing").alias("missing_cells"),
        F.max("line_no").alias("max_line_no"),
        F.max("has_surplus").alias("has_surplus"))
    out = files.join(per_file, "file_id", "left")
    return out.select(
        "file_id", "subject_id",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
        F.coalesce("missing_cells", F.lit(0)).cast("long").alias("missing_cells"),
        F.col("max_line_no").cast("long"),
        (F.col("landed_at").isNotNull() & ~F.coalesce("has_surplus", F.lit(False)))
        .alias("loaded"))


def _file_side(files_loaded: DataFrame, listed_files: int | None) -> DataFrame:
    """The loaded-file table, computed once, broadcast under a checked size.

    The loaded files are a subset of the file list, so the file-list size
    bounds the table. Checkpointing it means the surplus scan runs once.
    """
    if listed_files is not None and listed_files <= BROADCAST_MAX_FILES:
        shared_dir(files_loaded.sparkSession)
        return F.broadcast(files_loaded.checkpoint(eager=True))
    return files_loaded


def loaded_lines(files: DataFrame | CheckedFiles, samples: DataFrame, *, columns=None,
                 listed_files: int | None = None) -> DataFrame:
    """Sample lines of loaded files, with the file's list_pos, NaN as null.

    Copies are not removed here; the ordinal does that in its own shuffle.
    """
    cols = list(columns) if columns is not None else [*CHANNELS, "label"]
    loaded = files.loaded() if isinstance(files, CheckedFiles) else _file_side(
        loaded_files(files, samples), listed_files)
    lines = samples.select("file_id", "line_no", *cols).join(loaded, "file_id", "inner")
    return lines.select("subject_id", "file_id", "list_pos", "line_no",
                        *[nan_to_null(c).alias(c) if c in CHANNELS else F.col(c) for c in cols])


def ordered_lines(files: DataFrame | CheckedFiles, samples: DataFrame, *, partition_by=(),
                  name: str = "ordinal", first_flag: str | None = None,
                  listed_files: int | None = None, columns=None) -> DataFrame:
    """Distinct lines of loaded files numbered by list_pos, then line_no.

    With ``partition_by=("subject_id",)`` the numbering restarts per subject.
    """
    lines = loaded_lines(files, samples, columns=columns, listed_files=listed_files)
    return with_ordinal(lines, ["list_pos", "file_id"], "line_no", partition_by=partition_by,
                        name=name, distinct=True, first_flag=first_flag, n_rows=samples.count())


def scan_recordings(files: DataFrame | CheckedFiles, samples: DataFrame, *,
                    listed_files: int | None = None) -> DataFrame:
    """The ordered table of sample lines of every loaded file."""
    out = ordered_lines(files, samples, listed_files=listed_files)
    return out.select("subject_id", "file_id", "list_pos", "line_no", "ordinal",
                      *CHANNELS, "label")
