"""Benchmark decontamination that also finds questions with changed numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are matched by hash; the values behind the
placeholders must then agree between the item and the document. Each window is
also matched with its names as plain words, so that a copy in other case is found.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.fs import ensure_checkpoint_dir

NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs km/h mph ms hz khz mhz ghz kb mb gb tb "
         "v kv w kw mw j kj cal kcal pa kpa bar c f k usd eur gbp percent dollars euros pounds cents metres meters "
         "kilometres kilometers miles feet inches grams kilograms litres liters seconds minutes hours days weeks "
         "months years degrees").split()
# Capitalised words that are no names where they start a sentence.
OPENERS = ("The An This That These Those There Here What Who Whom Whose Which When Where Why How If In On At Of To By For "
           "From With Without And But Or So Then As He She It They We You His Her Its Their Our My Your Is Are Was Were Do "
           "Does Did Has Have Had Can Could Will Would Should May Might Must Not No Yes All Any Some Each Every Both One "
           "Two Three Many Much More Most After Before During While Since Until Because Although Let Find Solve Add "
           "Calculate Compute Suppose Given Yesterday Today Tomorrow Now").split()
# Windows with fewer plain words are matched by their literal words, so that runs of names or numbers match no others.
PLAIN_WORDS = 3
# Tables of up to so many narrow rows are broadcast, some 50 MB; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
PUNCTUATION = r"[!-/:-@\[-`{-~\u00a1-\u00bf\u2010-\u205e\u3001-\u303f]+"


def plain_words(text: Column) -> Column:
    """The text in lower case without punctuation; names keep a leading mark.

    A name is a capitalised word; at the start of a sentence, one that is not among OPENERS.
    """
    inside, opener = r"(?<=[\p{L}\p{N},;:]\s\p{Lu})", rf"(?<!(?=(?:{'|'.join(OPENERS)})\b)\p{{Lu}})"
    starts = r"(?<=(?:^|\s)[\"'(\[\u201c\u2018]?\p{Lu})"
    named = F.regexp_replace(text, rf"\p{{Lu}}(?=\p{{Ll}})(?:{inside}|{starts}{opener})", NAME + "$0")
    return F.trim(F.lower(F.regexp_replace(named, PUNCTUATION, "")), F.lit(" \t\r\n"))


def template_of(words: Column) -> Column:
    """`plain_words` with placeholders; the number of words stays the same."""
    names = F.regexp_replace(words, NAME + r"\S*+", NAME)
    numbers = F.regexp_replace(names, r"\p{N}(?<!\S\p{N})\S*+", NUMBER)
    return F.regexp_replace(numbers, f"{NUMBER} (?:{'|'.join(UNITS)})(?!\\S)", f"{NUMBER} {UNIT}")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, even where `use` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _word_hashes(words: Column) -> Column:
    return F.transform(F.split(words, r"\s+"), lambda w: F.xxhash64(w))


def _rolled(hashes: Column, size: int) -> Column:
    """Hashes of all windows of so many words from those of the words; the last `size` - 1 are not whole windows."""
    def joined(a: Column, b: Column, shift: int) -> Column:
        return F.zip_with(a, F.slice(b, shift + 1, 1 << 30), lambda x, y: F.xxhash64(x, y))

    if size == 1:
        return hashes
    half = 1 << ((size - 1).bit_length() - 1)
    if size == 2 * half:
        return bound(_rolled(hashes, half), lambda w: joined(w, w, half))
    return joined(_rolled(hashes, half), _rolled(hashes, size - half), half)


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """(`item_id`, `item_at`, `hash`, `free`) of every window of items whose windows have so many words.

    A window is `free` if it is matched by its template: with names as
    placeholders, and again with names as words. Windows with too few plain
    words are matched by all their literal words.
    """
    literal = F.translate("words", NAME, "")

    def placed(words: Column, template: Column, free: bool) -> DataFrame:
        kinds = F.split(template, r"\s+")
        n_plain = lambda i: F.size(F.filter(F.slice(kinds, i + 1, size), lambda w: w > UNIT))
        windows = F.transform(F.slice(bound(_word_hashes(words), lambda h: _rolled(h, size)), F.lit(1), F.size(kinds) - size + 1),
                              lambda h, i: F.struct(i.alias("at"), h.alias("hash"), (n_plain(i) >= min(size, PLAIN_WORDS)).alias("free")))
        return (items.where(F.col("size") == size).select("item_id", F.explode(windows).alias("w"))
                .select("item_id", F.col("w.at").alias("item_at"), "w.hash", "w.free").where(F.col("free") == free))

    names_open, names_kept = template_of(F.col("words")), template_of(literal)
    return (placed(names_open, names_open, True).union(placed(names_kept, names_kept, True))
            .union(placed(literal, names_kept, False)).distinct())


def _hash_filter(windows: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every hash in `windows` and for few others, as 16 bits or more for each up to 4 million."""
    longs = 1 << min(max(windows.count() // 4, 1).bit_length(), 16)
    place = lambda h: F.shiftrightunsigned(h, 6).bitwiseAND(F.lit(longs - 1)).cast("int")
    bit = lambda h: h.bitwiseAND(F.lit(63)).cast("int")
    found = windows.groupBy(place(F.col("hash")).alias("place")).agg(F.collect_set(bit(F.col("hash"))).alias("bits"))
    values = [0] * longs
    for row in found.toLocalIterator():
        value = sum(1 << b for b in row["bits"])
        values[row["place"]] = value - (1 << 64) if value >> 63 else value
    # One string that is turned into an array once, when the query is planned.
    table = F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
    return lambda h: F.getbit(table[place(h)], bit(h)) == 1


def _text_windows(texts: DataFrame, sizes: list[int], wanted: Callable[[Column], Column], literal: bool) -> DataFrame:
    """(`text_id`, `at`, `hash`) of the windows of `words` whose hash is `wanted`, for all sizes in one pass.

    Each word is hashed once with names as placeholders and once as a word; `literal` adds windows of all literal words.
    """
    plain = F.translate("words", NAME, "")
    readings = [template_of(F.col("words")), template_of(plain)] + [plain] * literal

    def windows(size: int, hashes: Column) -> Column:
        last = F.size(hashes["r0"]) - size

        def found(rolled: Column) -> Column:
            def of_reading(n: int) -> Column:
                own = rolled[f"r{n}"]
                new = lambda i: wanted(own[i]) & (own[i] != rolled[f"r{n - 1}"][i] if n else F.lit(True))
                places = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: (last >= 0) & new(i))
                return F.transform(places, lambda i: F.struct(i.alias("at"), own[i].alias("hash")))
            return F.concat(*(of_reading(n) for n in range(len(readings))))

        return bound(F.struct(*(_rolled(hashes[f"r{n}"], size).alias(f"r{n}") for n in range(len(readings)))), found)

    hashes = F.struct(*(_word_hashes(r).alias(f"r{n}") for n, r in enumerate(readings)))
    placed = bound(hashes, lambda h: F.concat(*(windows(size, h) for size in sizes)))
    return texts.where("words <> ''").select("text_id", F.explode(placed).alias("w")).select("text_id", "w.at", "w.hash")


def _slots(words: Column) -> Column:
    """(position, value, kind) of each placeholder."""
    both = F.arrays_zip(F.split(words, r"\s+").alias("value"), F.split(template_of(words), r"\s+").alias("kind"))
    placed = F.transform(both, lambda s, i: F.struct(i.alias("at"), s["value"].alias("value"), s["kind"].alias("kind")))
    return F.filter(placed, lambda s: s["kind"].isin(NAME, NUMBER, UNIT))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df`, marked for broadcast if it has at most so many rows; larger tables are joined by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def contaminated_texts(texts: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """(`text_id`, `item_id`, `coverage`, `changed_slots`) for every text that holds a benchmark item.

    `text_id` is the text's xxhash64, so equal texts are judged together,
    whatever their keys. An item counts as held if `min_coverage` of its
    windows, or of those matched by template, occur in the text and, wherever
    they line up, each value behind a placeholder stands for one value only,
    and no two names for the same one. An item of fewer than `window` words is
    one window. Items of a single word, which any text may hold, match nothing,
    nor do items without words and NULL texts.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    items = (benchmark.select(F.col(item).alias("item_id"), plain_words(F.col(item_text)).alias("words")).distinct()
             .withColumn("size", F.least(F.size(F.split("words", r"\s+")), F.lit(window))).where("size > 1").checkpoint())
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect()) or [window]
    item_windows = reduce(DataFrame.union, (_item_windows(items, n) for n in sizes)).checkpoint()
    lengths = item_windows.groupBy("item_id").agg(
        F.count_distinct("item_at").alias("item_windows"),
        F.count_distinct(F.when(F.col("free"), F.col("item_at"))).alias("free_windows"))

    worded = texts.select(F.xxhash64(text).alias("text_id"), plain_words(F.col(text)).alias("words"))
    literal = not item_windows.where("NOT free").isEmpty()
    hits = _text_windows(worded, sizes, _hash_filter(item_windows), literal).join(broadcast_if_small(item_windows), "hash")
    hits = (hits.select("text_id", "item_id", "item_at", "free", (F.col("at") - F.col("item_at")).alias("shift"))
            .distinct().checkpoint())

    # Values behind the placeholders where item and text line up.
    slots = items.select("item_id", F.explode(_slots(F.col("words"))).alias("slot"))
    slots = slots.select("item_id", F.col("slot.at").alias("slot_at"), F.col("slot.value").alias("item_value"),
                         (F.col("slot.kind") == NAME).alias("named"))
    expected = (hits.join(slots, "item_id").where(F.col("slot_at").between(F.col("item_at"), F.col("item_at") + window - 1))
                .select("text_id", "item_id", "shift", "item_value", "named", (F.col("slot_at") + F.col("shift")).alias("at"))
                .distinct().checkpoint())
    found = (texts.select(F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
             .join(broadcast_if_small(expected.select("text_id").distinct()), "text_id", "left_semi")
             .select("text_id", F.explode(_slots(plain_words(F.col("text")))).alias("slot"))
             .select("text_id", F.col("slot.at").alias("at"), F.col("slot.value").alias("value")).distinct())
    name = F.when(F.col("named"), F.col("value"))
    agree = ((F.count_distinct("item_value") == F.count_distinct("item_value", "value"))
             & (F.count_distinct(name) == F.count_distinct("item_value", name)))
    lined_up = (expected.join(found, ["text_id", "at"]).groupBy("text_id", "item_id", "shift")
                .agg(agree.alias("consistent"), F.collect_set(F.struct("item_value", "value")).alias("pairs")))

    # Words may be put in or left out within a copy, which shifts what follows. The shift with most windows sets the
    # values; others add their windows unless they give one of the item's values another meaning.
    agreed = hits.join(lined_up, ["text_id", "item_id", "shift"], "left").where("coalesce(consistent, true)")
    main = (agreed.groupBy("text_id", "item_id", "shift").agg(F.count_distinct("item_at").alias("n"), F.first("pairs").alias("pairs"))
            .groupBy("text_id", "item_id").agg(F.max_by("pairs", F.struct("n", "shift")).alias("main")))
    clash = F.exists("pairs", lambda p: F.exists("main", lambda m: (m["item_value"] == p["item_value"]) & (m["value"] != p["value"])))
    whole = agreed.join(main, ["text_id", "item_id"]).where(~F.coalesce(clash, F.lit(False)))
    changed = F.size(F.filter(F.coalesce("main", F.array()), lambda m: m["item_value"] != m["value"]))
    return (whole.groupBy("text_id", "item_id")
            .agg(F.count_distinct("item_at").alias("n"), F.count_distinct(F.when(F.col("free"), F.col("item_at"))).alias("n_free"),
                 F.max(changed).alias("changed_slots"))
            .join(lengths, "item_id").withColumn("coverage", F.greatest(
                F.col("n") / F.col("item_windows"), F.expr("try_divide(n_free, free_windows)")))
            .where(F.col("coverage") >= min_coverage)
            .select("text_id", "item_id", "coverage", "changed_slots").checkpoint())


def leaked_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 **options) -> DataFrame:
    """(`key`, `item_id`, `coverage`, `changed_slots`): one row per document and benchmark item it holds.

    Repeated rows give repeated results; documents with NULL keys are reported
    with a NULL key. Clean documents do not appear.
    """
    found = contaminated_texts(docs.select(text), benchmark, text=text, **options)
    return (docs.select(key, F.xxhash64(text).alias("text_id")).join(broadcast_if_small(found), "text_id")
            .select(key, "item_id", "coverage", "changed_slots"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """`docs` without the documents that hold a benchmark item; NULL texts stay."""
    found = contaminated_texts(docs.select(text), benchmark, text=text, **options).select(F.col("text_id").alias("__leaked")).distinct()
    marked = docs.withColumn("__text_id", F.xxhash64(text))
    return marked.join(broadcast_if_small(found), F.col("__text_id") == F.col("__leaked"), "left_anti").drop("__text_id")
