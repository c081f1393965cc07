"""Removes passages that earlier documents already hold.

Every run of three consecutive lines is hashed, and so is each line of ``RUN`` words and more. Running
text often has very long lines, so a sentence end also ends a line here. A passage may still hold none
of these, or be wrapped otherwise, so runs of ``RUN`` words are hashed too. They start with sentences, unless three
of these are short, and within long sentences at words that the text around them selects. Equal passages thus have
equal runs wherever they stand, and any passage of ``PASSAGE`` words holds a run.

Where a run occurred before, in a document with a smaller id or earlier in the same one, its words are
covered; overlapping and adjacent runs merge, and what no run covers is the text that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.tables import documents, settled, with_hashes

#: A text's words, each with the white space character after it; more white space makes words of its own.
WORDS = r"split({text}, r'(?<=[\x20\x09-\x0D])(?!\z)')"
#: A line ends after a line feed, or after white space that follows a full stop, exclamation or question mark.
SENTENCE_END = "substring({word}, -2, 1) in ('.', '!', '?')"
WINDOW = 3
#: Passages of so many words are found wherever they begin.
PASSAGE = 50
#: Of so many consecutive words of a sentence (a multiple of three), the one with the smallest hash starts a run of ``RUN`` words.
CHOICE = 12
RUN = PASSAGE - CHOICE + 1
#: Shorter passages ("Yes. No. Yes.") repeat by chance.
LEAST_CHARS = 60

#: Rows with the same id and text count as one document.
DOCUMENT = ["doc_id", "version"]


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value`` computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _windows(s: str, lines: str, where: str = "true") -> str:
    """SQL for the windows of three lines that start at ``s`` and have the hashes ``lines``."""
    together = ", ".join(f"{lines}[j + {k}]" for k in range(WINDOW))
    starts = f"filter(sequence(0, size({s}) - {WINDOW + 1}), j -> {where})"
    return f"if(size({s}) > {WINDOW}, transform({starts}, j -> struct({s}[j] as start, {s}[j + {WINDOW}] as end, xxhash64({together}) as hash)), array())"


def _joint(start: str, length: str) -> str:
    """SQL for one hash of ``length`` words; 16 digits for each make any part of a text cheap to take."""
    return f"xxhash64(substring(digits, 16 * ({start}) + 1, 16 * ({length})))"


def _runs() -> str:
    """SQL for the runs of a text, given the ``hashes`` of its ``words``, also as ``digits``: an array of ``start``, ``end`` and ``hash``.

    ``s`` has the places where lines start, and the text's end; ``p`` has those that stay when the text is wrapped otherwise.
    """
    def hashed(s: str) -> str:
        return f"transform(sequence(0, size({s}) - 2), j -> {_joint(f'{s}[j]', f'{s}[j + 1] - {s}[j]')})"

    after_sentence = SENTENCE_END.format(word="words[i - 1]")
    # Negative where only a line feed ends the line.
    ends = rf"transform(words, (w, i) -> if({SENTENCE_END.format(word='w')}, i + 1, if(endswith(w, '\n'), -i - 1, 0)))"
    ends = f"filter({ends}, i -> i <> 0 and abs(i) < size(words))"
    wrapped = f"exists(slice(s, j + 1, {WINDOW + 1}), i -> i > 0 and i < size(words) and not {after_sentence})"
    single = f"filter(transform(lines, (h, j) -> struct(s[j] as start, s[j + 1] as end, h as hash)), r -> r.end - r.start >= {RUN})"
    # A passage without three whole sentences that begins in the one before this ends before the third after this does.
    open_ended = f"filter(slice(p, 1, size(p) - 1), (i, j) -> coalesce(get(p, j + {WINDOW}), {2**31 - 1}) - p[greatest(j - 1, 0)] > {PASSAGE})"
    # The place in the low bits tells where the smallest hash is; of equal words, the first one counts.
    placed = "transform(hashes, (h, i) -> (h & -4294967296L) | i)"
    third = CHOICE // 3
    least_third = f"transform(sequence(0, size(placed) - {third}), i -> least({', '.join(f'placed[i + {k}]' for k in range(third))}))"
    least = f"transform(sequence(0, size(placed) - {CHOICE}), i -> least({', '.join(f'thirds[i + {k * third}]' for k in range(3))}))"
    long = f"filter(sequence(0, size(p) - 2), j -> p[j + 1] - p[j] >= {CHOICE})"
    inside = f"flatten(transform({long}, j -> array_distinct(slice(least, p[j] + 1, p[j + 1] - p[j] - {CHOICE - 1}))))"
    inside = _let("placed", placed, _let("thirds", least_third, _let("least", least, f"transform({inside}, i -> int(i & 4294967295L))")))
    chosen = f"filter(array_union({open_ended}, if(size(hashes) >= {CHOICE}, {inside}, array())), i -> i + {RUN} <= size(hashes))"
    words = f"transform({chosen}, i -> struct(i as start, i + {RUN} as end, {_joint('i', str(RUN))} as hash))"
    found = f"concat({_windows('p', 'whole')}, if(size(p) = size(s), array(), {_windows('s', 'lines', wrapped)}), {single}, {words})"
    found = _let("lines", hashed("s"), _let("whole", f"if(size(p) = size(s), lines, {hashed('p')})", found))
    places = "concat(array(0), {0}, array(size(words)))"
    found = _let("s", places.format("transform(ends, i -> abs(i))"), _let("p", places.format("filter(ends, i -> i > 0)"), found))
    return _let("ends", ends, found)


def repeated_runs(rows: DataFrame) -> DataFrame:
    """``doc_id, version, start, end`` for each run that occurred before, in words from 0; ``end`` is exclusive."""
    hashes = r"transform(words, w -> xxhash64(trim(trailing ' \t\n\u000B\u000C\r' from w)))"
    digits = "cast(array_join(transform(hashes, h -> hex(h | shiftleft(1L, 63))), '') as binary)"
    # Some of a run's own words tell it from others with the same hash.
    check = "hash(hashes[x.start], hashes[(x.start + x.end) div 2], hashes[x.end - 1])"
    runs = f"transform({_runs()}, x -> struct(x.start, x.end, x.hash, {check} as check))"
    runs = _let("words", WORDS.format(text="text"), _let("hashes", hashes, _let("digits", digits, runs)))
    # One shuffle brings equal runs together. Equal rows rank the same, so copies of a row don't repeat each other.
    in_order = Window.partitionBy("hash", "check").orderBy(*DOCUMENT, "start", "end")
    ranked = rows.select(*DOCUMENT, F.inline(F.expr(runs))).withColumn("place", F.rank().over(in_order))
    return ranked.filter("place > 1").select(*DOCUMENT, "start", "end")


def passages(covered: DataFrame) -> DataFrame:
    """``doc_id, version, passages``: merged runs as ``(start, end)``, in order."""
    in_order = Window.partitionBy(*DOCUMENT).orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        covered.withColumn("new", F.coalesce((F.col("start") > before).cast("int"), F.lit(1)))
        .withColumn("passage", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*DOCUMENT, "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return merged.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"))


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS
) -> DataFrame:
    """``docs`` with repeated passages of ``least_chars`` and more cut from the text; rows, other columns and order stay.

    The first occurrence, by id and then by position, stays. Texts of fewer than three lines and fewer
    than ``RUN`` words have no run and stay whole. Null texts stay null. Rows without an id are compared as if their id were smaller
    than all others. Rows that share an id and the text count as one document.
    """
    # Hashes of the text tell rows without an id apart: 62 bits in place of the id, and 64 as for all rows.
    no_id = F.shiftrightunsigned(F.xxhash64(F.lit("no id"), text_col), 2) - F.lit(2**63 - 1) - 1
    doc_id, version = F.coalesce(F.col(id_col).cast("long"), no_id), F.xxhash64(text_col)
    rows = docs.select(doc_id.alias("doc_id"), version.alias("version"), F.col(text_col).alias("text"))
    found = settled(passages(repeated_runs(rows.filter("text is not null")))).toDF("__id", "__version", "__passages")
    # Each passage that is cut leaves the words since the one before it.
    part = "array_join(slice(words, {0} + 1, greatest({1} - {0}, 0)), '')"
    long = f"filter(__passages, p -> length({part.format('p.start', 'p.end')}) >= {int(least_chars)})"
    gaps = f"transform(sequence(0, size(long)), i -> {part.format('if(i = 0, 0, long[i - 1].end)', 'if(i = size(long), size(words), long[i].start)')})"
    cut = f"if(__passages is null, `{text_col}`, {_let('words', WORDS.format(text=f'`{text_col}`'), _let('long', long, f"array_join({gaps}, '')"))})"
    # Texts that stay whole stay where they are; only the others are shuffled.
    near, whole = with_hashes(docs, version, found.select("__version"))
    out = near.join(found, (doc_id == F.col("__id")) & (version == F.col("__version")), "left")
    return out.select(*[F.expr(cut).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]).union(whole)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold, with the number of characters cut."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.length("text").alias("chars_before"))
    return without_repeated_lines(docs).select(
        "doc_id", "text", (F.coalesce("chars_before", F.lit(0)) - F.coalesce(F.length("text"), F.lit(0))).alias("chars_cut")
    )
