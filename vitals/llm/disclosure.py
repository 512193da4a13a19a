"""Personal data in texts, and the words that give it away.

Fixed patterns find e-mail addresses, network addresses, card numbers and phone
numbers. Removing only those can leave words that point to the same person. How
strongly a word reveals an entity is estimated from the corpus: the share of the
entity's information content that seeing the word in a line provides, which is
their pointwise mutual information over the entity's own information. The
estimate is smoothed, so it holds for entities that occur only once, too. Words
above one threshold are generalised, words above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitals.llm.columns import as_row, let, located, words_of
from vitals.llm.tables import stored

#: The kinds of personal data, in the order in which they are reported.
KINDS = ("email", "ip", "card", "phone")
#: Each pattern can start a match only where the plain pattern would, so that long runs are scanned once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_VALUE = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: Words are runs of characters other than white space, without the punctuation around them.
PUNCTUATION = ".,;:!?\"'()[]"

#: A word reveals an entity by the share of its information that it provides.
GENERALISE, REMOVE = 0.75, 0.9
#: Beside a word that reveals an entity, the entity is found at least this often, however rare it is elsewhere.
LIKELY = 0.25
#: Each word counts as if it had been in so many more lines, which hold an entity as often as any line does.
DOUBT = 2

_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def personal_data(text: Column) -> Column:
    """The personal data in a text by kind, then start; a null text has none."""
    n_digits = lambda x: F.char_length(F.regexp_replace(x.value, "[^0-9]", ""))
    kinds = {
        "email": (F.contains(text, F.lit("@")), EMAIL, None),
        "ip": (text.rlike("[0-9]\\.[0-9]"), IP, lambda x: x.value.rlike(IP_VALUE)),
        "card": (text.rlike("[0-9]"), CARD, lambda x: _luhn(x.value)),
        "phone": (F.contains(text, F.lit("+")), PHONE, lambda x: n_digits(x).between(8, 15)),
    }
    parts = []
    for kind, (possible, pattern, valid) in kinds.items():
        found = located(text, pattern)
        found = F.filter(found, valid) if valid else found
        named = F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), x.start.alias("start"), x.end.alias("end"), x.value.alias("value")))
        parts.append(F.when(possible, named).otherwise(F.array().cast(_SPANS)))
    return F.concat(*parts)


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_private``: the ``spans`` of its personal data, and the ``text`` if it has any."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("_private", let(personal_data(text), lambda x: F.struct(x.alias("spans"), F.when(F.size(x) > 0, text).alias("text"))))


def _private_lines(found: DataFrame) -> DataFrame:
    """Each line that holds personal data: ``text_key``, ``line_start``, ``line`` and the ``entities`` in it."""
    texts = found.select("_private.*").where("text is not null").withColumn("text_key", F.md5("text")).dropDuplicates(["text_key"])
    texts = stored(texts, "private-texts")
    parts = texts.select("text_key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    before = Window.partitionBy("text_key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = parts.select("text_key", F.coalesce(F.sum(F.char_length("line") + 1).over(before), F.lit(0)).cast("int").alias("start"), "line")
    # No personal data goes on in the next line, so each lies in the last line that starts before it.
    spans = texts.select("text_key", F.explode("spans").alias("span")).select("text_key", F.col("span.start").alias("start"), F.lit(None).cast("string").alias("line"), "span")
    so_far = Window.partitionBy("text_key").orderBy("start", F.col("span").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.withColumn("span", F.lit(None).cast(spans.schema["span"].dataType)).union(spans).withColumn("line_start", F.last(F.when(F.col("line").isNotNull(), F.col("start")), True).over(so_far))
    return placed.groupBy("text_key", "line_start").agg(F.max("line").alias("line"), F.collect_list("span").alias("entities")).where(F.size("entities") > 0)


def _placed_words(lines: DataFrame) -> DataFrame:
    """``lines`` once for each ``written`` word, with its ``start`` and ``end`` in the text."""
    parts = lines.select("*", F.posexplode(F.split("line", r"\s")).alias("at", "part"))
    before = Window.partitionBy("text_key", "line_start").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("line_start") + F.coalesce(F.sum(F.char_length("part") + 1).over(before), F.lit(0))
    begin += F.char_length("part") - F.char_length(F.ltrim("part", F.lit(PUNCTUATION)))
    words = parts.withColumn("start", begin.cast("int")).withColumn("written", F.btrim("part", F.lit(PUNCTUATION))).where("written <> ''")
    return words.withColumn("end", F.col("start") + F.char_length("written"))


def revealing_words(words: DataFrame, places: DataFrame, docs: DataFrame, generalise: float = GENERALISE) -> DataFrame:
    """``place``, ``word`` and ``share``: how much of an entity's information a word provides.

    ``words`` has the ``word`` of each ``line_key``, ``places`` is from
    ``_places``. A word counts wherever it occurs in the corpus. Words, entities
    and words beside an entity all count once for each different line, so copies
    of one text are no evidence either way.
    """
    pairs = places.join(words.distinct(), "line_key").groupBy("place", "word").agg(F.count("*").alias("joint"), F.first("entity_lines").alias("entity_lines"))
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").select(F.xxhash64("line").alias("line_key"), "line")
    copies = stored(lines.groupBy("line_key").agg(F.count("*").alias("n")), "line-copies")
    chance = F.least(F.col("entity_lines") / float(copies.count() or 1), F.lit(0.999999))
    together = F.col("joint") + DOUBT * chance
    likely = together / (F.col("times") + DOUBT)
    share = F.when(likely >= LIKELY, 1 - F.log(likely) / F.log(chance))
    pairs = stored(pairs.withColumn("word_key", F.xxhash64("word")), "word-pairs")
    return pairs.join(_line_counts(lines, copies), "word_key").select("place", "word", share.alias("share")).where(F.col("share") >= generalise)


def _line_counts(lines: DataFrame, copies: DataFrame) -> DataFrame:
    """``word_key`` and ``times``: in how many different lines each word occurs.

    All lines are counted, and the surplus of those with copies is taken off, so
    that only these lines have to be brought together.
    """
    repeated = lines.join(stored(copies.where("n > 1"), "repeated-lines"), "line_key").dropDuplicates(["line_key"])
    keys = F.array_distinct(F.transform(words_of(F.lower("line")), lambda w: F.xxhash64(F.btrim(w, F.lit(PUNCTUATION)))))
    counted = lambda part, n: part.select(F.explode(keys).alias("word_key"), n.alias("n"))
    words = counted(lines, F.lit(1).cast("long")).union(counted(repeated, 1 - F.col("n")))
    return words.groupBy("word_key").agg(F.sum("n").alias("times"))


def _places(lines: DataFrame) -> DataFrame:
    """The sets of lines that hold an entity: ``line_key``, ``place`` and its number of ``entity_lines``.

    Entities in the same lines are revealed by the same words, so they share one place.
    """
    values = lines.select("line_key", F.explode(F.transform("entities", lambda s: s.value)).alias("value")).distinct()
    entities = values.groupBy("value").agg(F.count("*").alias("entity_lines"), F.bit_xor("line_key").alias("place"))
    return values.join(entities, "value").select("line_key", "place", "entity_lines").distinct()


def with_revealing_words(found: DataFrame, texts: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """``found``, made by ``with_personal_data``, with ``_revealing``: the words that reveal its personal data.

    Such a word lies in the same line as the entity and outside all personal
    data. Its kind is ``general`` or ``removed``. ``texts`` is the whole corpus.
    """
    lines = stored(_private_lines(found).withColumn("line_key", F.xxhash64("line")), "private-lines")
    places = stored(_places(lines), "places")
    words = _placed_words(lines).where(~F.exists("entities", lambda s: (s.start < F.col("end")) & (s.end > F.col("start"))))
    words = stored(words.select("text_key", "line_key", F.lower("written").alias("word"), "start", "end", "written"), "placed-words")
    revealing = revealing_words(words.select("line_key", "word"), places, texts.select(F.col("text").cast("string").alias("text")), generalise)
    hits = words.join(places, "line_key").join(revealing, ["place", "word"]).groupBy("text_key", "start", "end", "written").agg(F.max("share").alias("share"))
    kind = F.when(F.col("share") >= remove, "removed").otherwise("general")
    hits = hits.groupBy(F.col("text_key").alias("_text_key")).agg(F.array_sort(F.collect_list(F.struct(kind.alias("kind"), "start", "end", F.col("written").alias("value")))).alias("_revealing"))
    joined = found.withColumn("_text_key", F.md5("_private.text")).join(stored(hits, "revealing-words"), "_text_key", "left")
    return joined.withColumn("_personal", F.col("_private.spans")).withColumn("_revealing", F.coalesce("_revealing", F.array().cast(_SPANS)))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def disclosure_report(docs: DataFrame) -> DataFrame:
    """Where each text holds personal data or words that reveal it.

    Returns one row per row of ``docs``: ``doc_id``, the number of spans of each
    base kind, ``base_spans`` and ``spans`` (the revealing words too) as text. A
    null text counts as empty and has none. Repeated rows count each time, other
    columns are left out, and an empty table stays empty.
    """
    count = lambda kind: F.size(F.filter("_personal", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    found = stored(with_personal_data(docs.select("doc_id", "text")).drop("text"), "personal-data")
    return with_revealing_words(found, docs).select("doc_id", *map(count, KINDS), span_text(F.col("_personal")).alias("base_spans"), span_text(F.concat("_personal", "_revealing")).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind and revealing words generalised or removed.

    Other columns, rows and null texts stay as they are. Only texts that hold
    personal data are brought together with the words that reveal it.
    """
    spans = F.array_sort(F.transform(F.concat("_personal", "_revealing"), lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"), s.value.alias("value"))))
    general = lambda s: F.when(s.value.rlike(r"^\p{N}+$"), "[number]").when(s.value.rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
    label = lambda s: F.when(s.kind == "removed", "").when(s.kind == "general", general(s)).otherwise(F.concat(F.lit("["), s.kind, F.lit("]")))

    def replace(so_far: Column, s: Column) -> Column:
        fresh = s.start >= so_far.at
        added = F.concat(so_far.text, F.substring(F.col("text"), so_far.at + 1, s.start - so_far.at), label(s))
        return F.struct(F.greatest(so_far.at, s.end).alias("at"), F.when(fresh, added).otherwise(so_far.text).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = let(spans, lambda s: F.aggregate(s, start, replace, lambda a: F.concat(a.text, F.substring(F.col("text"), a.at + 1, F.char_length("text")))))
    found = with_personal_data(docs.select(as_row(docs), F.col("text").cast("string").alias("text")))
    private = F.col("_private.text").isNotNull()
    changed = with_revealing_words(found.where(private), docs).select(F.col("row").withField("text", text).alias("row"))
    return found.where(~private).select("row").union(changed).select("row.*")
