"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: lower-case words, with a typed placeholder for each
number (also of several words), for each name (capitalised words inside a sentence) and for each unit
after a number.  A capitalised word that opens a sentence may be a name or not, so each text has two templates,
one for either case, and matches by one of them.  Windows of ``WINDOW`` template words are joined by hash with
those of the benchmark.  Windows that match along one alignment of a document
and a question are taken together, also with those of neighbouring alignments,
as a word added or dropped shifts all that follows.  Two things are checked:

* they cover at least ``COVERAGE`` percent of the question's words;
* the slots are consistent: each value in the question stands for one value
  in the document, and for names and units the other way round, too.  So "Ann
  gives Bob 3 apples, Bob ..." matches "Eve gives Tom 7 apples, Tom ...", but
  not "..., Eve ...".  Different numbers may become equal ones by chance.

Only windows that may be in the benchmark leave the task that reads a text.
They are told by a bitmap of fixed size, whatever the benchmark's size; what
passes it by chance falls out in the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.llm.memory import releasing
from skymetrics.llm.wordhash import TextBlock, gram_hashes, hash_spans, mix, text_blocks
from skymetrics.session import ensure_checkpoint_dir
from skymetrics.sources.tables import read_table

WINDOW = 8
# A window of placeholders alone says nothing; this many of its words must be plain (half of a shorter one).
PLAIN_WORDS = 3
COVERAGE = 70
BITMAP_BITS = 1 << 22
# Each window sets a bit by the low half of its hash and one by the high half, so few others pass by chance.
BITMAP_SHIFTS = (0, 32)

NUMBER_WORDS = """
two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

UNITS = """
mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer
kilometers mg g kg t oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes ml l litre
litres liter liters gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months
year years c f k degree degrees percent dollar dollars euro euros cent cents usd eur gbp w kw v a hz j kj n pa kph mph
""".split()

_LETTER, _DIGIT = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_KINDS[48:58] = _DIGIT

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_PLACEHOLDERS = mix(np.arange(1, 5, dtype=np.uint64))


def _hashes_of(terms: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(terms).encode(), np.uint8)
    ends = np.cumsum([len(t) for t in terms])
    return np.sort(hash_spans(data, np.concatenate(([0], ends[:-1])), ends))


_known: dict[str, np.ndarray] = {}


def _is_in(hashes: np.ndarray, terms: str) -> np.ndarray:
    if not _known:
        _known.update(numbers=_hashes_of(NUMBER_WORDS), units=_hashes_of(UNITS), powers=_hashes_of(["hundred", "thousand", "million", "billion"]))
    return np.isin(hashes, _known[terms])


Template = tuple[np.ndarray, np.ndarray]


def template_words(block: TextBlock) -> tuple[Template, Template, np.ndarray]:
    """Both templates, each a hash and a slot value (0 for a plain word) per word, and each row's first word.

    In the second template, capitalised words that open a sentence are names, each one a word of its own.
    """
    data = block.data.copy()
    if not len(data):
        nothing = np.empty(0, np.uint64), np.empty(0, np.uint64)
        return nothing, nothing, np.zeros(len(block.offsets), np.int64)
    kinds = _KINDS[data]
    # quotation marks, dashes and fixed spaces beyond ASCII are no letters
    sign = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    kinds[sign] = kinds[sign + 1] = kinds[sign + 2] = 0
    sign = np.flatnonzero(data[:-1] == 0xC2)
    kinds[sign] = kinds[sign + 1] = 0
    inner = np.flatnonzero(((data[1:-1] == 44) | (data[1:-1] == 46)) & (kinds[:-2] == _DIGIT) & (kinds[2:] == _DIGIT)) + 1
    kinds[inner] = _DIGIT

    capital = (data >= 65) & (data < 91)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F))
    capital[accented] = True
    data[accented + 1] += 0x20
    data[(data >= 65) & (data < 91)] += 32

    row_start = np.zeros(len(data) + 1, bool)
    row_start[block.offsets] = True
    change = np.concatenate(([True], kinds[1:] != kinds[:-1], [True])) | row_start
    edges = np.flatnonzero(change)
    held = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][held], edges[1:][held]
    hashes = hash_spans(data, starts, ends)

    number_word = _is_in(hashes, "numbers")
    number = (kinds[starts] == _DIGIT) | number_word
    # words of one number stand a space or hyphen apart: "twenty-one", "two hundred and five"
    first = np.searchsorted(starts, block.offsets)
    first_word = np.zeros(len(starts) + 1, bool)
    first_word[first] = True
    touches = np.zeros(len(starts) + 1, bool)
    touches[1:-1] = (starts[1:] - ends[:-1] == 1) & np.isin(data[ends[:-1].clip(max=len(data) - 1)][:len(starts) - 1], (10, 32, 45))
    touches &= ~first_word
    after = np.concatenate(([False], number[:-1])) & touches[:-1]
    ahead = np.concatenate((number_word[1:], [False])) & touches[1:]
    inner = ((hashes == _hashes_of(["one"])) & (np.concatenate(([False], number_word[:-1])) & touches[:-1] | ahead)
             | (hashes == _hashes_of(["and"])) & np.concatenate(([False], _is_in(hashes, "powers")[:-1])) & after & ahead)
    number_word |= inner
    number |= inner
    joined = number_word & np.concatenate(([False], number[:-1])) & touches[:-1]
    # a sentence starts with its text, or after a mark that ends one
    marks = np.concatenate(([0], np.cumsum((data == 46) | (data == 33) | (data == 63) | (data == 10) | (data == 58))))
    before = np.concatenate(([0], ends[:-1]))
    opening = row_start[starts] | (marks[starts] > marks[np.minimum(before, starts)])
    capitals = np.concatenate(([0], np.cumsum(capital)))
    opening |= first_word[:-1]
    capitalised = capital[starts] & (capitals[ends] - capitals[starts] == 1) & ~number
    name = capitalised & ~opening
    follows = np.concatenate(([False], number[:-1])) & ~first_word[:-1]
    unit = follows & ~number
    unit[unit] = _is_in(hashes[unit], "units")

    # a name or number of several words takes one place; a name goes by its first word, a number by all
    whole = ~(name & np.concatenate(([False], name[:-1])) | joined)
    at = np.flatnonzero(whole)
    values = np.add.reduceat(hashes, at) if len(at) else hashes
    number, unit, hashes, starts = number[whole], unit[whole], hashes[whole], starts[whole]
    values = np.where(number, values, hashes)

    def template(names: np.ndarray) -> Template:
        kind = np.select([number, names[whole], unit], [_NUMBER, _NAME, _UNIT], _WORD)
        slot = kind != _WORD
        # the last two bits of a value tell its kind
        return np.where(slot, _PLACEHOLDERS[kind], hashes), np.where(slot, values & ~np.uint64(3) | kind.astype(np.uint64), np.uint64(0))

    return template(name), template(capitalised), np.searchsorted(starts, block.offsets)


def _may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes whose bits are all set."""
    at = np.arange(len(hashes))
    for shift in BITMAP_SHIFTS:
        bits = hashes[at] >> np.uint64(shift) & np.uint64(BITMAP_BITS - 1)
        at = at[(bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)]
    return at


def _windows(template: Template, first: np.ndarray, length: int, openings: bool,
             bitmap: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row, hash and slot values of each window with enough plain words; with a bitmap, of those that it may hold."""
    words, slots = template
    hashes, gram_first = gram_hashes(words, first, length)
    hashes = mix(hashes) if openings else hashes  # each template only meets its like
    held = np.arange(len(hashes)) if bitmap is None else _may_hold(bitmap, hashes)
    rows = np.searchsorted(gram_first, held, side="right") - 1
    places = held - gram_first[rows]
    at = places + first[rows]
    inside = slots[at[:, None] + np.arange(length)]
    good = np.count_nonzero(inside == 0, axis=1) >= min(PLAIN_WORDS, (length + 1) // 2)
    return rows[good], places[good], hashes[held[good]], inside[good]


_WINDOW_COLUMNS = "id {}, place int, length int, openings boolean, window long, slots array<long>"


def _window_rows(texts: DataFrame, lengths: list[int], bitmap=None) -> DataFrame:
    """Windows of ``(id, text)`` in the given lengths; with a bitmap, only those that it may hold."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                *templates, first = template_words(block)
                for length, openings in product(lengths, (False, True)):
                    rows, places, hashes, slots = _windows(templates[openings], first, length, openings, bitmap.value if bitmap else None)
                    values = pa.array(np.ascontiguousarray(slots).view(np.int64).ravel())
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(rows + block.first)), pa.array(places, pa.int32()),
                        pa.array(np.full(len(rows), length), pa.int32()), pa.array(np.full(len(rows), openings)), pa.array(hashes.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * length, pa.int32()), values)],
                        ["id", "place", "length", "openings", "window", "slots"])

    return texts.mapInArrow(releasing(windows), _WINDOW_COLUMNS.format(texts.schema["id"].dataType.simpleString()))


def _item_sizes(items: DataFrame) -> DataFrame:
    """(id, words): number of template words of each question."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(template_words(block)[-1]) for block in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*counts, []]), pa.int64())], ["id", "words"])

    return items.mapInArrow(releasing(sizes), f"id {items.schema['id'].dataType.simpleString()}, words long")


def _bitmap(windows: DataFrame):
    """The bits of all window hashes, sent to the tasks (512 KiB at most)."""
    # hashes are unsigned where they are made and signed in Spark; the bits taken are the same
    bits = F.array(*[F.shiftrightunsigned("window", shift).bitwiseAND(F.lit(BITMAP_BITS - 1)) for shift in BITMAP_SHIFTS])
    words = (windows.select(F.explode(bits).alias("bit"))
             .select(F.shiftright("bit", 6).cast("int").alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).collect())
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    for row in words:
        out[row["word"]] = row["bits"]
    return windows.sparkSession.sparkContext.broadcast(out.view(np.uint64))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``(id, item_id, matched_words, item_words, changed_slots)`` for each document that holds a question.

    A question found several times in a document gives one row, its fullest
    match.  Null and empty texts hold nothing; questions without words are
    never found.  Each row is judged by itself, also where its id is null or repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = (benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).cast("string").alias("text"))
             .where("id IS NOT NULL AND text IS NOT NULL").dropDuplicates())
    sized = _item_sizes(items).where("words > 0")
    lengths = sorted(r[0] for r in sized.select(F.least("words", F.lit(WINDOW)).cast("int")).distinct().collect())
    item_windows = (_window_rows(items, lengths).join(sized, "id").where(F.col("length") == F.least("words", F.lit(WINDOW)))
                    .select("window", F.struct(F.col("id").alias("item"), F.col("openings").alias("template")).alias("item"), F.col("place").alias("item_place"), F.col("slots").alias("item_slots"), "words")
                    .checkpoint())
    row = F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"))
    texts = docs.select(row.alias("id"), F.col(text_column).cast("string").alias("text"))
    # all that follows is worked out per document and question, so their windows are brought together once
    matched = (_window_rows(texts, lengths, _bitmap(item_windows)).join(item_windows, "window")
               .select("id", "item.*", "words", (F.col("place") - F.col("item_place")).alias("shift"), "item_place", "item_slots", "slots")
               .repartition("id", "item")
               .select("id", "item", "template", "words", "shift", "item_place", F.posexplode(F.arrays_zip("item_slots", "slots")).alias("i", "pair"))
               .select("id", "item", "template", "words", "shift", (F.col("item_place") + F.col("i")).alias("word"), "pair.*")
               # windows overlap; a maximum of numbers is hashed, so that a word is sorted once and not for every window
               .groupBy("id", "item", "template", "words", "shift", "word", "item_slots").agg(F.max("slots").alias("slots"))
               .groupBy("id", "item", "template", "words", "shift", "word").agg(F.max(F.struct("item_slots", "slots")).alias("pair")))
    # bands of alignments overlap, so that any that lie within the reach of each other share one
    aligned = (matched.groupBy("id", "item", "template", "words", "shift").agg(F.collect_list(F.struct("word", "pair")).alias("cells"))
               .withColumns({"held": F.size("cells"), "reach": F.greatest(F.lit(2), F.floor(F.col("words") * (100 - COVERAGE) / 100))}))
    alone, band = F.struct(F.lit(True).alias("alone"), F.col("shift").cast("long").alias("at")), F.floor(F.col("shift") / F.col("reach"))
    shared = [F.struct(F.lit(False).alias("alone"), (band + i).alias("at")) for i in (0, 1)]
    joined = (aligned.withColumn("band", F.explode(F.when(F.col("held") < F.col("words"), F.array(alone, *shared)).otherwise(F.array(alone))))
              .select("id", "item", "template", "words", "band", "shift", "held", F.inline("cells"))
              .groupBy("id", "item", "template", "words", "band", "word").agg(F.max_by("pair", F.struct("held", "shift")).alias("pair")))
    value, own = F.col("pair.item_slots"), F.col("pair.slots")
    slot = value != 0
    one_to_one = slot & (value.bitwiseAND(F.lit(3)) != _NUMBER)
    found = (joined.groupBy("id", "item", "template", "words", "band")
             .agg(F.count("*").alias("matched"), F.size(F.collect_set(F.when(slot, F.col("pair")))).alias("pairs"),
                  F.size(F.collect_set(F.when(slot, value))).alias("values"),
                  F.size(F.collect_set(F.when(one_to_one, F.col("pair")))).alias("own_pairs"), F.size(F.collect_set(F.when(one_to_one, own))).alias("own"),
                  F.size(F.collect_set(F.when(slot & (value != own), value))).alias("changed"))
             .where((F.col("pairs") == F.col("values")) & (F.col("own_pairs") == F.col("own"))
                    & (100 * F.col("matched") >= COVERAGE * F.col("words"))))
    best = found.groupBy("id", "item").agg(F.max(F.struct("matched", (-F.col("changed")).alias("unchanged"), "words")).alias("m"))
    return best.select(F.col("id.id").alias(id_column), F.col("item").alias(item_column), F.col("m.matched").alias("matched_words"),
                       F.col("m.words").alias("item_words"), (-F.col("m.unchanged")).cast("int").alias("changed_slots"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows that hold no benchmark question, with all their columns."""
    leaks = find_leaks(docs, benchmark, id_column, text_column).select(F.col(id_column).alias("_leak")).distinct()
    return docs.join(leaks, docs[id_column] == F.col("_leak"), "left_anti")


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every row of ``documents`` that holds an item of ``benchmark``."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
