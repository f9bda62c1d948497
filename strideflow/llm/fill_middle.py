"""Fill-in-middle training texts: a document's middle part moves behind its end.

A text is cut into units (white space with the word after it, or white space at the end)
and split at two of the borders between them, drawn from a hash of the document's id. A
marker in front of each part lets a model learn to write the middle from both sides.

No text is cut into strings. A batch's UTF-8 buffer is scanned for the borders; every
part then has a fixed displacement between its old and its new place. A difference array
holds the changes of displacement, its cumulative sum gives every byte its own, and one
NumPy scatter writes the whole batch. Restoring finds the markers, derives the same
displacements from them and gathers. Batches are taken in slices of a few megabytes.

There is no shuffle, and the same id gives the same cuts in every run.

Defined results: a null or empty text stays an empty text in plain form; a null id counts
as an empty string, so such rows are cut at the same shares; texts that contain a marker
stay plain; repeated rows each get a result; columns named like a result are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm.frames import add_columns, read_table, without
from strideflow.llm.words import slices, text_buffer

#: Markers in front of the parts.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = 3
#: Order of the parts (0 prefix, 1 middle, 2 suffix) in each form; plain texts are not moved.
FORMS = ("plain", "psm", "spm")
_ORDER = {1: (0, 2, 1), 2: (2, 0, 1)}
_LETTERS = np.frombuffer(b"PMS", np.uint8)

SPACE = np.array([b == 0x20 or 9 <= b <= 13 for b in range(256)])


def unit_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units end in the bytes of consecutive texts, and the bounds of each text's ends."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = SPACE[data]
    last = np.zeros(len(data), bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    after = np.append(space[1:], True)
    ends = np.flatnonzero(last | (~space & after)) + 1
    return ends, np.searchsorted(ends, bounds, side="right")


def displacements(starts: np.ndarray, moved: np.ndarray, size: int) -> np.ndarray:
    """How far each of size bytes moves, given the ascending starts of the parts and each
    part's own displacement."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(moved, prepend=0))
    return np.cumsum(steps[:-1])


def markers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all markers that lie within one text, and the texts' numbers."""
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")))
    at = at[np.isin(data[at + 1], _LETTERS)]
    first, last = (np.searchsorted(bounds, x, side="right") - 1 for x in (at, at + 2))
    return at[first == last], first[first == last]


def _part_table(form: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Start of each part's text within its output, (n, 3) like lengths."""
    begins = np.zeros_like(lengths)
    begins[:, 1] = lengths[:, 0]
    begins[:, 2] = lengths[:, 0] + lengths[:, 1]
    for code, order in _ORDER.items():
        rows = form == code
        at = np.zeros(int(rows.sum()), np.int64)
        for part in order:
            at = at + _MARK
            begins[rows, part] = at
            at = at + lengths[rows, part]
    return begins


def move_middles(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, fim_percent: int,
                 spm_percent: int) -> tuple[np.ndarray, ...]:
    """Transform consecutive texts: (output bytes, output bounds, form, units, part lengths
    in code points). draws has four non-negative integers per text."""
    ends, of_text = unit_ends(data, bounds)
    units = np.diff(of_text)
    cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
    form = np.where(draws[:, 3] % 100 < spm_percent, 2, 1)
    form[(units == 0) | (draws[:, 2] % 100 >= fim_percent)] = 0
    form[markers(data, bounds)[1]] = 0
    # Byte positions of the two cuts: the end of that many units, or the start of the text.
    padded = np.append(ends, 0)
    places = np.where(cuts > 0, padded[of_text[:-1, None] + cuts - 1], bounds[:-1, None])
    borders = np.column_stack([bounds[:-1], places, bounds[1:]])
    lengths = np.diff(borders, axis=1)
    sizes = np.diff(bounds) + np.where(form > 0, 3 * _MARK, 0)
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    begins = out_bounds[:-1, None] + _part_table(form, lengths)

    out = np.empty(out_bounds[-1], np.uint8)
    moved = displacements(borders[:, :3].ravel(), (begins - borders[:, :3]).ravel(), len(data))
    out[np.arange(len(data)) + moved] = data
    marked = begins[form > 0] - _MARK
    out[marked], out[marked + 1], out[marked + 2] = ord("<"), _LETTERS, ord(">")

    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return out, out_bounds, form, units, np.diff(chars[borders], axis=1)


def restore_middles(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The original texts of consecutive outputs: (bytes, bounds)."""
    sizes = np.diff(bounds) - np.where(form > 0, 3 * _MARK, 0)
    text_bounds = np.concatenate([[0], np.cumsum(sizes)])
    sources, lengths = np.zeros((len(form), 3), np.int64), np.zeros((len(form), 3), np.int64)
    sources[:], lengths[:, 0] = bounds[:-1, None], np.diff(bounds)
    marks, owner = markers(data, bounds)
    for code, order in _ORDER.items():
        rows = np.flatnonzero(form == code)
        own = marks[form[owner] == code].reshape(-1, 3)  # these texts hold exactly their three markers
        stops = np.column_stack([own[:, 1:], bounds[rows + 1]])
        for place, part in enumerate(order):
            sources[rows, part] = own[:, place] + _MARK
            lengths[rows, part] = stops[:, place] - own[:, place] - _MARK
    targets = text_bounds[:-1, None] + np.cumsum(lengths, axis=1) - lengths
    moved = displacements(targets.ravel(), (sources - targets).ravel(), int(text_bounds[-1]))
    return data[np.arange(text_bounds[-1]) + moved], text_bounds


def _strings(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """One Arrow string column from consecutive (bytes, bounds)."""
    columns = [pa.StringArray.from_buffers(len(b) - 1, pa.py_buffer(b.astype(np.int32)), pa.py_buffer(d))
               for d, b in parts]
    return pa.concat_arrays(columns) if columns else pa.array([], pa.string())


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", *, seed: int = 42,
                   fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Add fim_text, its form (plain, psm: prefix-suffix-middle, spm: suffix-prefix-middle),
    n_units, and prefix_chars and middle_chars in code points (null if plain).

    fim_percent of the texts are transformed, spm_percent of those into the form spm.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_buffer(batch.column(text))
        numbers = batch.column("_draws").flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
        texts, forms, counts, chars = [], [], [], []
        for first, last in slices(offsets):
            out, bounds, form, units, lengths = move_middles(
                data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], numbers[first:last],
                fim_percent, spm_percent)
            texts.append((out, bounds))
            forms.append(form)
            counts.append(units)
            chars.append(lengths)
        form, lengths = np.concatenate(forms), np.concatenate(chars)
        return [_strings(texts), pa.array(np.array(FORMS, object)[form], pa.string()),
                pa.array(np.concatenate(counts), pa.int64()),
                *[pa.array(lengths[:, i], pa.int64(), mask=form == 0) for i in range(2)]]

    fields = "fim_text string, form string, n_units long, prefix_chars long, middle_chars long"
    return add_columns(without(docs, "_draws").withColumn("_draws", draws), fields, compute, drop=("_draws",))


def restore_texts(table: DataFrame, fim_text: str = "fim_text", form: str = "form") -> DataFrame:
    """Add restored, the original text of each output of fill_in_middle."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = text_buffer(batch.column(fim_text))
        names = batch.column(form).to_pylist()
        codes = np.array([FORMS.index(n) if n else 0 for n in names], np.int64)
        return [_strings([restore_middles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], codes[a:b])
                          for a, b in slices(offsets)])]

    return add_columns(table, "restored string", compute)


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its form, the lengths of its parts, and digests of the output and of the
    text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    moved = fill_in_middle(docs).drop("text")
    return restore_texts(moved).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
