"""Finding and removing personal data, in DataFrame operations only.

Addresses and numbers are found by pattern: e-mail, IP, payment card (Luhn
check) and telephone.  Each distinct value found is a protected entity.

Removing an entity's own text is not enough if the words around it give it
away.  How strongly a term t reveals an entity e is the share of the entity's
information that the term carries, from the corpus's own counts of documents:

    disclosure(t, e) = PMI(t; e) / -log p(e),   PMI = log p(t, e) / (p(t) p(e))

It is 1 for a term that occurs only in texts with the entity and near 0 for
common words.  Wherever they stand in a text with the entity, terms are removed
from ``REMOVE`` on and generalised to a placeholder from ``GENERALISE`` on.  A
term counts only if it stood in ``SUPPORT`` different texts with the entity.
Near copies of a text with the same characters around the entity are one text.

Most pairs of a term and an entity need not be formed.  At best, all texts with
the rarer of the two hold the other.  So a term in T of N documents reaches the
disclosure g for an entity in E of them only if T <= N^(1-g) E^g.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.tables import stored

GENERALISE, REMOVE, SUPPORT = 0.6, 0.9, 3
BESIDE = 100
BANDS, ROWS = 8, 4
MASK = "\uE000"
KINDS = ("email", "ip", "card", "phone")
SPACE = r"[\x20\x09-\x0D]"
PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~«»“”„‘’‚–—…¿¡"""

# The patterns start only where a run of their characters starts and never
# give back what they took, so long runs cost linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the value's digits pass the check for payment cards."""
    number = digits(value)
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    ))
    return F.length(number).between(13, 19) & (F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0)


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4)
    & F.forall(F.split(value, r"\."), lambda part: F.right(part, F.lit(4)).cast("int") <= 255),
    "card": luhn,
    "phone": lambda value: F.length(digits(value)).between(9, 15),
}


def offsets(pieces: Column, first: Column) -> Column:
    """Structs (start, end, value) of strings that follow each other from ``first``."""
    begin = F.struct(first.cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("starts"))
    starts = F.aggregate(
        pieces,
        begin,
        lambda s, p: F.struct((s["at"] + F.length(p)).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")),
    )["starts"]
    return F.zip_with(starts, pieces, lambda at, p: F.struct(at.alias("start"), (at + F.length(p)).alias("end"), p.alias("value")))


def pattern_spans(text: Column, kind: str) -> Column:
    """All valid matches of a kind, in order, as SPAN."""
    pattern = F.lit(PATTERNS[kind])
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1)
    both = F.flatten(F.zip_with(gaps, found, lambda gap, match: F.array(gap, F.coalesce(match, F.lit("")))))
    matches = F.filter(offsets(both, F.lit(0)), lambda span, i: (i % 2 == 1) & (span["end"] > span["start"]))
    spans = F.transform(
        F.filter(matches, lambda span: VALID[kind](span["value"])),
        lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value")),
    )
    needed = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else text.rlike(PATTERNS[kind])
    return F.when(needed, spans).otherwise(F.array().cast(SPAN)).cast(SPAN)


def base_spans(docs: DataFrame, name: str = "base") -> DataFrame:
    """Add ``name``: the spans of all kinds, by kind as in KINDS, then by start."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn(name, F.concat(*[pattern_spans(text, kind) for kind in KINDS]))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every character of the spans replaced by MASK, so that places stay."""
    return F.aggregate(spans, text, lambda t, s: F.concat(
        F.substring(t, F.lit(1), s["start"].cast("int")),
        F.repeat(F.lit(MASK), (s["end"] - s["start"]).cast("int")),
        F.substring(t, (s["end"] + 1).cast("int"), F.length(t)),
    ))


def as_term(word: Column) -> Column:
    """The word in lower case without punctuation around it."""
    return F.btrim(F.lower(word), F.lit(PUNCTUATION))


def terms_of(text: str) -> Column:
    """The different terms of a text, without words that hold masked characters."""
    words = F.filter(F.split(text, SPACE + "+"), lambda word: ~word.contains(MASK))
    return F.array_distinct(F.transform(words, as_term))


def families(texts: DataFrame) -> DataFrame:
    """(text_key, family) of ``texts`` (text_key, masked): near copies share a family.

    Texts are near copies if they agree in one of BANDS bands of ROWS minimum
    hashes of their runs of five words: 98% of those of the similarity 0.8, 1%
    of those of 0.2.  A family is named after the smallest key that shares a
    band with the text.
    """
    run = rf"(?<![^\x20\x09-\x0D])(?=([^\x20\x09-\x0D]++(?:{SPACE}++[^\x20\x09-\x0D]++){{0,4}}))"
    runs = texts.select("text_key", F.explode(F.regexp_extract_all("masked", F.lit(run))).alias("run"))
    runs = runs.select("text_key", F.xxhash64("run").alias("run"))
    least = runs.groupBy("text_key").agg(*[F.min(F.xxhash64(F.lit(k), "run")).alias(f"least{k}") for k in range(BANDS * ROWS)])
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"least{b * ROWS + k}" for k in range(ROWS)]) for b in range(BANDS)])
    bands = stored(least.select("text_key", F.explode(bands).alias("band")), "private-bands")
    shared = bands.groupBy("band").agg(F.min("text_key").alias("head"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    named = bands.join(stored(shared.select("band", "head"), "private-heads"), "band", "left")
    return named.groupBy("text_key").agg(F.min(F.coalesce("head", "text_key")).alias("family"))


def disclosures(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(text_key, term, disclosure): the terms of each text that reveal one of its entities, with the strongest disclosure.

    ``texts`` has the texts of ``docs`` with entities: text_key, copies, masked and mentions (entity, passage).
    """
    held = texts.select("text_key", "copies", F.inline("mentions")).groupBy("text_key", "entity").agg(F.min("passage").alias("passage"), F.first("copies").alias("copies"))
    held = held.join(families(texts), "text_key").withColumn("context", F.xxhash64("family", "passage"))
    held = stored(held.select("text_key", "entity", "context", "copies"), "private-held")
    # An entity in fewer contexts has no term with enough of them.
    entities = held.groupBy("entity").agg(F.countDistinct("context").alias("contexts"), F.sum("copies").alias("with_entity"))
    held = held.join(stored(entities.where(F.col("contexts") >= SUPPORT).drop("contexts"), "private-entities"), "entity")
    held = stored(held, "private-supported")

    total = float(docs.count())
    with_term = docs.select(F.explode(terms_of("text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    most = held.agg(F.max("with_entity")).first()[0] or 0

    def frequent(with_entity: Column) -> Column:
        """The number of documents beyond which a term discloses too little; a little more, for rounding."""
        return total ** (1 - GENERALISE) * F.pow(with_entity, F.lit(GENERALISE)) * (1 + 1e-9)

    with_term = stored(with_term.where((F.col("with_term") >= SUPPORT) & (F.col("with_term") <= frequent(F.lit(most))) & (F.col("term") != "")), "private-counts")
    words = texts.join(held.select("text_key").distinct(), "text_key", "left_semi").select("text_key", F.explode(terms_of("masked")).alias("term"))
    rare = F.col("with_term") <= frequent(F.col("with_entity"))
    pairs = stored(words.join(with_term, "term").join(held, "text_key").where(rare), "private-pairs")

    pmi = F.log(F.col("both") * total / (F.col("with_term") * F.col("with_entity")))
    # An entity of all documents is revealed by nothing.
    disclosure = F.try_divide(pmi, F.log(total / F.col("with_entity")))
    counted = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(F.countDistinct("context").alias("contexts"), F.sum("copies").alias("both"))
    revealing = counted.where(F.col("contexts") >= SUPPORT).select("entity", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= GENERALISE)
    strongest = pairs.join(stored(revealing, "private-revealing"), ["entity", "term"]).groupBy("text_key", "term").agg(F.max("disclosure").alias("disclosure"))
    return stored(strongest, "private-strongest")


def revealing_terms(docs: DataFrame) -> DataFrame:
    """(text_key, terms): the spans of terms that reveal an entity of the same text, by text.

    A term's kind is ``term`` if it is to be generalised and ``removed`` if it
    is to go.
    """
    found = base_spans(docs.select("text")).where(F.size("base") > 0)
    found = found.groupBy("text").agg(F.first("base").alias("base"), F.count(F.lit(1)).alias("copies"))

    def mention(span: Column) -> Column:
        before = F.substring("text", F.greatest(F.lit(1), span["start"] - BESIDE + 1).cast("int"), F.least(F.lit(BESIDE), span["start"]).cast("int"))
        after = F.substring("text", (span["end"] + 1).cast("int"), F.lit(BESIDE))
        return F.struct(F.xxhash64(span["kind"], span["value"]).alias("entity"), F.xxhash64(before, after).alias("passage"))

    texts = found.select(F.xxhash64("text").alias("text_key"), "copies", masked(F.col("text"), F.col("base")).alias("masked"), F.transform("base", mention).alias("mentions"))
    texts = stored(texts, "private-texts")
    strongest = disclosures(docs, texts)

    # Every occurrence, placed by the lengths of all pieces before it.
    pieces = F.regexp_extract_all("masked", F.lit(rf"{SPACE}+|[^\x20\x09-\x0D]+"), F.lit(0))
    placed = texts.join(strongest.select("text_key").distinct(), "text_key", "left_semi").select("text_key", F.posexplode(pieces).alias("place", "word"))
    end = F.sum(F.length("word")).over(Window.partitionBy("text_key").orderBy("place"))
    placed = placed.withColumn("end", end).where(~F.col("word").contains(MASK)).select("text_key", as_term(F.col("word")).alias("term"), "word", "end")
    kind = F.when(F.col("disclosure") >= REMOVE, "removed").otherwise("term")
    span = F.struct(kind.alias("kind"), (F.col("end") - F.length("word")).alias("start"), "end", F.col("word").alias("value"))
    spans = placed.join(strongest, ["text_key", "term"]).select("text_key", span.alias("span"))
    return stored(spans.groupBy("text_key").agg(F.sort_array(F.collect_list("span")).cast(SPAN).alias("terms")), "private-terms")


def private_spans(docs: DataFrame) -> DataFrame:
    """Add ``base`` (pattern spans) and ``terms`` (revealing terms) to every row.

    Places count code points from 0; ends are exclusive.  A null or empty text
    has no spans.  Input columns of those two names are replaced.
    """
    docs = docs.drop("base", "terms")
    terms = revealing_terms(docs).withColumnRenamed("text_key", "__text_key")
    found, none = base_spans(docs), F.array().cast(SPAN)
    # Only texts with an entity have terms, so the others need not be shuffled to them.
    private = found.where(F.size("base") > 0).withColumn("__text_key", F.xxhash64("text")).join(terms, "__text_key", "left").drop("__text_key")
    private = private.withColumn("terms", F.coalesce("terms", none))
    return private.unionByName(found.where(F.size("base") == 0).withColumns({"base": none, "terms": none}))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced: [EMAIL], [IP], [CARD], [PHONE], [TERM] or nothing.

    Overlapping spans are replaced together, by the first one's placeholder.
    Other columns stay as they are; a null text stays null.
    """
    found = private_spans(docs)
    spans = F.array_sort(F.transform(F.concat("base", "terms"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    found = found.withColumn("__spans", spans)
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        sign = F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        more = F.when(span["start"] >= state["at"], F.array(gap, sign)).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], more).alias("parts"))

    done = F.aggregate("__spans", begin, step)
    clean = F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text")))
    text = F.when(F.size("__spans") > 0, clean).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])
