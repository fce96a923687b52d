"""Finds documents that contain benchmark questions, also with other numbers, names or units in them.

Texts are turned into templates: numbers, names and units become typed
placeholders. Windows of five words are looked up among those of the benchmark,
once as plain lower-cased words and once as template words. Where the plain
words cover most of a question, it was copied. Where only the template does, the
words behind the placeholders are compared: a re-parameterised question puts the
same new value wherever the question repeats a value, and another text of the
same form does not. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import checkpoint_root

WINDOW_WORDS = 5
# Share of a question's words that must lie in matched windows, and of its placeholders that must agree.
MIN_COVERAGE = 0.8
MIN_CONSISTENT = 0.8
# Template windows need this many words that are no placeholders to point to a question, or forms such as "NUMBER NAME NUMBER"
# would match anywhere. The other windows count only beside one that does.
MIN_LITERAL_WORDS = 3
# Tables of up to so many rows (of a few numbers each) are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

# Words that count as units after a number.
UNITS = (
    "km m cm mm mile miles foot feet ft inch inches yard yards kg g mg pound pounds lb lbs ounce ounces oz ton tons "
    "l ml liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years dollar dollars cent cents euro euros percent degree degrees kb mb gb tb mph kmh"
).split()
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"

# Capitalised words that are never taken for names, because they begin sentences; words that are also names are left out.
OPENERS = (
    "The This That These Those There What Which Who Whom Whose When Where Why How If It He She They After Before While During "
    "Until Since With Without From For And Or But Each Every Does Did Is Are Was Were Can Could Would Should "
    "Suppose Find Compute Calculate Determine Solve Explain Describe"
).split()
# Any other capitalised word may be a name. Within a sentence it most likely is one.
ANY_NAME = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}\p{{N}}])(?!(?:{'|'.join(OPENERS)})(?!\p{{L}}))(\p{{Lu}}\p{{Ll}}+)"
INNER_NAME = r"(?=\p{Lu})(?<=[\p{L}\p{N},;:]\s)" + ANY_NAME


def marked_text(text: Column, names: str = ANY_NAME) -> Column:
    """Lower-cased text in which a control character stands before each name, number and unit."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), "[\x01-\x03]", " ")
    text = F.regexp_replace(text, r"[.,:](?<=\p{N}.)(?=\p{N})", "")  # 3.5 and 1,000 are one number
    text = F.regexp_replace(text, names, NAME + "$1")
    text = F.regexp_replace(F.lower(text), r"(\p{N}+)", f" {NUMBER}$1 ")
    return F.regexp_replace(text, rf"(?<=\p{{N}}\s{{1,2}})({'|'.join(UNITS)})(?!\p{{L}})", UNIT + "$1")


def words(text: Column) -> Column:
    """Words of a marked text or template; other characters separate them."""
    return F.filter(F.split(text, rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}{NUMBER}{UNIT}]+"), lambda w: w != "")


def template_words(marked: Column) -> Column:
    """Words of a marked text with placeholders instead of names, numbers and units."""
    return words(F.regexp_replace(marked, rf"([{NAME}{NUMBER}{UNIT}])[\p{{L}}\p{{M}}\p{{N}}]+", "$1"))


def plain_words(marked: Column) -> Column:
    """The lower-cased words themselves, as many as in the template."""
    return words(F.translate(marked, NAME + NUMBER + UNIT, ""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def windows(hashes: Column, window: Callable[[Column], Column]) -> Column:
    """``window(at)`` for the start of each window of a text's word hashes; none where the text is shorter than a window."""
    return F.transform(F.filter(F.sequence(F.lit(0), F.size(hashes)), lambda at: at + WINDOW_WORDS <= F.size(hashes)), window)


def window_hash(hashes: Column, at: Column) -> Column:
    return F.xxhash64(*[hashes[at + i] for i in range(WINDOW_WORDS)])


def word_hashes(template: Column) -> Column:
    return F.transform(template, lambda w: F.xxhash64(w))


def covered_words(starts: Column) -> Column:
    """Number of words in the windows that begin at ``starts``."""
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + WINDOW_WORDS - 1)))))


def placed_windows(
    texts: DataFrame, key: str, at: str, value: str, form: Callable[[Column], Column] = template_words, names: str = ANY_NAME
) -> DataFrame:
    """One row per window of each text: its hash ``window``, its position, its marked words and the text's length in words."""
    content = lambda values, hashes: windows(hashes, lambda i: F.struct(
        i.alias(at), window_hash(hashes, i).alias("window"),
        F.array(*[values[i + j] for j in range(WINDOW_WORDS)]).alias(value), F.size(hashes).alias("text_words"),
    ))
    each = let(marked_text(F.col("text"), names), lambda marked: let(
        words(marked), lambda values: let(word_hashes(form(marked)), lambda hashes: content(values, hashes))
    ))
    return texts.select(key, F.inline(each))


def is_placeholder(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(NAME, NUMBER, UNIT)


def template_windows(benchmark: DataFrame) -> DataFrame:
    """The questions' template windows; ``telling`` are those with enough literal words.

    A capitalised word at the start of a sentence may be a name or not ("Tom has",
    "Trains leave"), so windows with such a word are given in both readings;
    ``named`` is the one in which it is a name, as in the documents' templates.
    """
    literal = F.size(F.filter("item_value", lambda w: ~is_placeholder(w)))
    read = lambda names: placed_windows(benchmark, "item_id", "item_at", "item_value", names=names).withColumn("named", F.lit(names == ANY_NAME))
    both = read(ANY_NAME).union(read(INNER_NAME)).groupBy("item_id", "item_at", "window", "item_value", "text_words").agg(F.max("named").alias("named"))
    return both.withColumn("telling", literal >= MIN_LITERAL_WORDS)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The questions' plain windows (``copied``) and telling template windows; ``beyond`` counts the words that lie in none of these."""
    telling = template_windows(benchmark).where("telling")
    named_starts = F.collect_set(F.when(F.col("named"), F.col("item_at")))
    reach = telling.groupBy("item_id", "text_words").agg(covered_words(named_starts).alias("reach"))
    telling = telling.join(reach, ["item_id", "text_words"]).withColumn("beyond", F.col("text_words") - F.col("reach"))
    plain = placed_windows(benchmark, "item_id", "item_at", "item_value", plain_words).withColumn("beyond", F.lit(0))
    columns = ("item_id", "item_at", "window", "text_words", "beyond")
    return plain.select(*columns, F.lit(True).alias("copied")).union(telling.select(*columns, F.lit(False)))


def sized(table: DataFrame) -> DataFrame:
    """Marks a table for broadcast if it is small enough; its rows are counted first."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def covered_items(documents: DataFrame, asked: DataFrame) -> DataFrame:
    """Pairs of document and question whose shared windows cover most of the question's words, or may do so with the words beyond."""
    found = lambda words: let(word_hashes(words), lambda hashes: windows(hashes, lambda at: window_hash(hashes, at)))
    both = let(marked_text(F.col("text")), lambda marked: F.array_union(found(template_words(marked)), found(plain_words(marked))))
    each = documents.select("doc_id", F.explode(both).alias("window"))
    return (
        each.join(sized(asked), "window")
        .groupBy("doc_id", "item_id", "copied", "text_words", "beyond").agg(covered_words(F.collect_set("item_at")).alias("covered"))
        .where((F.col("covered") + F.col("beyond")) / F.col("text_words") >= MIN_COVERAGE)
        .select("doc_id", "item_id", "copied", (F.col("covered") / F.col("text_words")).alias("coverage"))
    )


def same_form(likely: DataFrame, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Coverage by template windows, and the share of a question's placeholder values that stand for one value in the document.

    Shared windows at the same distance (position in the document minus position
    in the question) belong to one occurrence of the question, which needs a
    telling window. The occurrence with the most compared values counts.
    """
    asked = template_windows(benchmark)
    given = placed_windows(documents, "doc_id", "doc_at", "doc_value").drop("text_words")
    places = likely.join(asked.where("telling"), "item_id").join(given, ["doc_id", "window"])
    places = places.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("distance")).distinct()
    pairs = places.join(asked, "item_id").withColumn("doc_at", F.col("item_at") + F.col("distance")).join(given, ["doc_id", "doc_at", "window"])
    covered = pairs.groupBy("doc_id", "item_id", "text_words").agg(covered_words(F.collect_set("item_at")).alias("covered"))
    covered = covered.select("doc_id", "item_id", (F.col("covered") / F.col("text_words")).alias("coverage")).where(F.col("coverage") >= MIN_COVERAGE)
    values = pairs.select("doc_id", "item_id", "distance", F.explode(F.arrays_zip("item_value", "doc_value")).alias("v"))
    agreed = values.where(is_placeholder(F.col("v.item_value"))).groupBy("doc_id", "item_id", "distance", "v.item_value").agg(
        (F.min("v.doc_value") == F.max("v.doc_value")).cast("double").alias("agrees")
    )
    each = agreed.groupBy("doc_id", "item_id", "distance").agg(F.avg("agrees").alias("share"), F.count("*").alias("compared"))
    consistent = each.groupBy("doc_id", "item_id").agg(F.max_by("share", F.struct("compared", "share")).alias("consistent"))
    return covered.join(consistent, ["doc_id", "item_id"], "left").withColumn("consistent", F.coalesce("consistent", F.lit(1.0)))


def row_key() -> Column:
    """Tells documents apart by id and text, as one id may stand on several texts."""
    return F.xxhash64("doc_id", "text")


def contaminated_rows(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The questions found, with the document's ``row_key`` as ``doc_id``."""
    checkpoint_root(documents.sparkSession)
    documents = documents.where("doc_id is not null").select(row_key().alias("doc_id"), "text")
    benchmark = benchmark.where("item_id is not null").select("item_id", "text")
    found = covered_items(documents, benchmark_windows(benchmark)).checkpoint()
    copies = found.where("copied").select("doc_id", "item_id", "coverage", F.lit(1.0).alias("consistent"))
    likely = found.where("not copied").select("doc_id", "item_id").join(copies, ["doc_id", "item_id"], "left_anti")
    suspects = documents.join(sized(likely.select("doc_id").distinct()), "doc_id", "left_semi")
    return copies.union(same_form(likely, suspects, benchmark).where(F.col("consistent") >= MIN_CONSISTENT))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a benchmark question, word by word or re-parameterised.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``. Returns one row per document and question found: ``doc_id``,
    ``item_id``, ``coverage`` (share of the question's words in shared windows)
    and ``consistent`` (share of the question's names, numbers and units that
    stand for one value each; 1 if it has none or was copied word by word).
    Clean documents give no row. With new values, only questions that somewhere
    have three literal words among five can be found.
    Rows with a null id, empty texts and questions shorter than a window give
    none either; equal rows count once, and another text under the same id is
    judged, and reported, on its own. Other columns are ignored.
    """
    found = contaminated_rows(documents, benchmark).withColumnRenamed("doc_id", "row").checkpoint()
    rows = documents.where("doc_id is not null").select("doc_id", row_key().alias("row")).join(sized(found), "row")
    return rows.distinct().select("doc_id", "item_id", "coverage", "consistent")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark question was found; rows without an id stay."""
    found = contaminated_rows(documents, benchmark).select(F.col("doc_id").alias("_row")).distinct()
    return documents.withColumn("_row", F.when(F.col("doc_id").isNotNull(), row_key())).join(found, "_row", "left_anti").select(*documents.columns)


def contaminated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in the documents."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
