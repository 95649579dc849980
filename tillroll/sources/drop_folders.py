"""List files and read records from drop folders laid out as ``<root>/<organization>/...``.

Spark's file sources skip names that start with ``_`` or ``.``, so tasks first stage new files in
a scratch folder, named by file id. Staging also keeps them from changing during the read. Spark's
text source then splits them into lines, and the few multiline quoted records are reassembled.
"""

import shutil
from collections.abc import Iterator
from datetime import datetime, timezone
from pathlib import Path

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.delimited import FIELD_PATTERN
from tillroll.functions.values import matches
from tillroll.operators.frames import (
    aggregate,
    derive,
    flat_map,
    local_frame,
    union_all,
)
from tillroll.operators.joins import (
    lookup_join,
    shuffle_partitions,
    materialize_for_stats,
)
from tillroll.operators.ordering import with_preceding_max, with_preceding_sum
from tillroll.scratch import materialize, scratch_folder
from tillroll.sources.named_files import open_root

ENCODINGS = ("UTF-8", "ISO-8859-1")

_UNCLOSED_QUOTE_PATTERN = f'(?:{FIELD_PATTERN},)*+"(?:[^"]++|"")*+'
_VALID_RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?"

_LISTING_SCHEMA = (
    "path string, is_file boolean, file_owner string, created_at timestamp_ntz,"
    " modified_at timestamp_ntz"
)
_FILE, _ORDER = ["file_id"], ["line_no"]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively with their ``path``, organization and timestamps.

    Owners are available only on mounted file systems. The traversal is breadth-first, so each
    folder is a separate unit of work.
    """
    file_system, base_path = open_root(root)

    def list_folder(folder: dict) -> Iterator[tuple]:
        for entry in file_system.get_file_info(
            fs.FileSelector(f"{base_path}/{folder['path']}")
        ):
            path = entry.path.removeprefix(f"{base_path}/")
            if entry.is_file:
                owner_and_ctime = _get_owner_and_ctime(file_system, entry.path)
                yield path, True, *owner_and_ctime, _to_utc_datetime(
                    entry.mtime.timestamp()
                )
            elif entry.type == fs.FileType.Directory:
                yield path, False, None, None, None

    folders = local_frame(spark, [("",)], "path string")
    listings = []
    while not folders.isEmpty():
        listings.append(
            materialize(
                flat_map(_repartition_by_path(folders), list_folder, _LISTING_SCHEMA)
            )
        )
        folders = listings[-1].where("NOT is_file")
    return derive(
        union_all(listings).where("is_file AND contains(path, '/')").drop("is_file"),
        organization_code="substring_index(path, '/', 1)",
        file_name="substr(path, instr(path, '/') + 1)",
    )


def read_contents(root: str, files: DataFrame) -> DataFrame:
    """Return the ``file_id`` and full binary ``content`` of each non-empty file in ``files``."""
    contents = files.sparkSession.read.format("binaryFile").load(
        _copy_to_scratch(root, files)
    )
    return contents.selectExpr("bigint(_metadata.file_name) AS file_id", "content")


def read_records(
    root: str, files: DataFrame, encoding: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records in ``files``, and the ``file_id`` and ``fault`` of undecodable files.

    Each record has a ``file_id``, ``line_text`` and starting ``line_no``. A CSV record can span
    multiple lines if its open quote is eventually closed properly; otherwise it is treated as a
    single line. A file that isn't valid in ``encoding`` produces no records.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"The encoding must be one of {ENCODINGS}")
    lines = materialize(_read_lines(root, files, encoding))
    decode_errors = materialize(
        aggregate(
            lines.where("text IS NULL"),
            _FILE,
            fault=f"count(*) || ' lines are not {encoding}'",
        )
    )
    numbered_lines = _assign_line_numbers(lines, decode_errors)
    csv_files = files.where("endswith(path, '.csv')").select("file_id")
    quoted_lines = numbered_lines.where("""contains(text, '"')""")
    spans = _find_multiline_spans(
        lookup_join(quoted_lines, csv_files, _FILE, spread_by=_ORDER, how="left_semi")
    )
    span_lines = materialize(
        derive(spans, line_no="explode(sequence(first, last))").drop("last")
    )

    tagged_lines = numbered_lines.join(span_lines, [*_FILE, *_ORDER], "left")
    multiline_records = aggregate(
        tagged_lines.where("first IS NOT NULL"),
        [*_FILE, "first"],
        text=r"array_join(array_sort(collect_list(struct(line_no, text))).text, '\n')",
    )
    records = (
        tagged_lines.where("first IS NULL")
        .select(*_FILE, *_ORDER, "text")
        .union(multiline_records)
    )
    line_text = F.regexp_replace("text", r"\r\z", "").alias("line_text")
    return records.select(*_FILE, *_ORDER, line_text), decode_errors


def _read_lines(root: str, files: DataFrame, encoding: str) -> DataFrame:
    """Read each line's ``text`` (null if undecodable), file ``split`` and ``serial`` number."""
    lines = files.sparkSession.read.text(_copy_to_scratch(root, files), lineSep="\n")
    decode_expr = (
        "try_validate_utf8(value)"
        if encoding == "UTF-8"
        else f"decode(value, '{encoding}')"
    )
    return lines.selectExpr(
        "bigint(_metadata.file_name) AS file_id",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        f"{decode_expr} AS text",
    )


def _assign_line_numbers(lines: DataFrame, decode_errors: DataFrame) -> DataFrame:
    """Number the lines of decodable files. Relies on ``serial`` being consecutive per split."""
    splits = aggregate(lines, [*_FILE, "split"], lowest="min(serial)", size="count(*)")
    valid_splits = materialize(splits.join(decode_errors, "file_id", "left_anti"))
    offsets = materialize_for_stats(
        with_preceding_sum(valid_splits, _FILE, ["split"], "size", "before")
    )
    with_offsets = lookup_join(
        lines, offsets, [*_FILE, "split"], spread_by=["serial"], how="inner"
    )
    return with_offsets.selectExpr(
        "file_id", "before + serial - lowest + 1 AS line_no", "text"
    )


def _find_multiline_spans(quoted_lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each multiline record.

    Each line that affects the quote state (open or closed) either resets it to a known value or
    toggles it. The current state is therefore that of the last reset, flipped once per later toggle.
    """
    continuation_text = F.concat(F.lit('"'), "text")
    quote_flags = {
        "opens": matches("text", _UNCLOSED_QUOTE_PATTERN),
        "stays": matches(continuation_text, _UNCLOSED_QUOTE_PATTERN),
        "closes": matches(continuation_text, _VALID_RECORD_PATTERN),
    }
    transitions = materialize(
        quoted_lines.withColumns(quote_flags).where("opens OR NOT stays").drop("text")
    )
    with_flips = with_preceding_sum(
        transitions, _FILE, _ORDER, F.expr("int(opens AND closes)"), "flips"
    )
    state_reset = F.expr(
        "IF(opens AND closes, NULL, struct(line_no, flips + int(opens) AS phase))"
    )
    with_last_reset = with_preceding_max(
        with_flips, _FILE, _ORDER, state_reset, "decided"
    )
    quote_states = derive(
        with_last_reset, was_open="(flips + coalesce(decided.phase, 0)) % 2 = 1"
    )
    span_start = F.expr(
        "IF(opens AND NOT (was_open AND (stays OR closes)), line_no, NULL)"
    )
    with_start = with_preceding_max(quote_states, _FILE, _ORDER, span_start, "first")
    return with_start.where("was_open AND closes").selectExpr(
        "file_id", "first", "line_no AS last"
    )


def _copy_to_scratch(root: str, files: DataFrame) -> str:
    staging_path = scratch_folder(files.sparkSession, "deliveries")
    (source_fs, source_base), (target_fs, target_base) = open_root(root), open_root(
        staging_path
    )

    def copy_file(file: dict) -> Iterator[tuple]:
        with (
            source_fs.open_input_stream(
                f"{source_base}/{file['path']}", compression=None
            ) as src,
            target_fs.open_output_stream(f"{target_base}/{file['file_id']}") as dst,
        ):
            shutil.copyfileobj(src, dst)
        yield (file["file_id"],)

    target_fs.create_dir(target_base)
    flat_map(
        _repartition_by_path(files.select("file_id", "path")),
        copy_file,
        "file_id bigint",
    ).count()
    return staging_path


def _repartition_by_path(df: DataFrame) -> DataFrame:
    return df.repartition(shuffle_partitions(df), "path")


def _get_owner_and_ctime(
    file_system: fs.FileSystem, path: str
) -> tuple[str | None, datetime | None]:
    if not isinstance(file_system, fs.LocalFileSystem):
        return None, None
    file_stat = Path(path).stat()
    try:
        owner = Path(path).owner()
    except KeyError:
        owner = str(file_stat.st_uid)
    return owner, _to_utc_datetime(file_stat.st_ctime)


def _to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, timezone.utc).replace(tzinfo=None)
