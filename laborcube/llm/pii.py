"""Personal data: finding it, and removing the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Deleting them is not enough
if a rare word of the text occurs in the same documents only: whoever knows the word knows the
person. So the corpus tells how strongly each term of a document reveals an entity in it: the
pointwise mutual information of term and entity, as a share of the entity's own information. A term
above the lower threshold is generalised to a placeholder, above the upper one removed, wherever it
stands in the document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborcube.llm.tables import text_or_empty, written

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Kinds in the order in which spans with one start are listed. Possessive repeats and the
#: condition on what stands before keep long runs without a match linear; matches are the same.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match of the kind holds: texts without it are not searched.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
TERM = r"\p{L}[\p{L}\p{N}]{2,}+"
PIECE = r"(?s).{1,4000}+[\p{L}\p{N}]*+"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column) -> Column:
    """Sum of all values before each."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(values, begin, lambda done, n: F.struct(
        (done["at"] + n).alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all")), lambda done: done["all"])


def _positions(lengths: Column) -> Column:
    """Where each of some consecutive pieces starts, given their lengths.

    Extending an array copies it, so sums run over runs of about a root of the number of pieces each.
    """
    def joined(runs: Column) -> Column:
        starts = _running(F.transform(runs, lambda r: F.aggregate(r, F.lit(0), lambda total, n: total + n)))
        return F.flatten(F.zip_with(runs, starts, lambda r, start: F.transform(_running(r), lambda at: at + start)))

    def cut(all_lengths: Column) -> Column:
        run = F.ceil(F.sqrt(F.size(all_lengths))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(all_lengths), run), lambda i: F.slice(all_lengths, i, run))

    return _with(_with(lengths, cut), joined)


def matches(text: Column, pattern: str) -> Column:
    """All matches in ``text`` as an array of (start, end, value), counted in code points."""
    def placed(values: Column) -> Column:
        # One more gap than matches: the text after the last.
        steps = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0)))
        ends = F.slice(_positions(steps), F.lit(2), F.size(values))
        return F.zip_with(ends, values, lambda end, value: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number fits."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.translate(value, " ().-+", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Personal data in ``text``: array of (start, rank, end, value), by start and then kind."""
    kinds = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        hint = text.contains(_HINTS[kind]) if kind in _HINTS else text.rlike(r"[0-9][\x20-]?[0-9]")
        found = F.filter(matches(text, pattern), lambda m: _valid(kind, m["value"]))
        spans = F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["value"].alias("value")))
        kinds.append(F.when(hint, spans).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")))
    return F.array_sort(F.concat(*kinds))


def _mentions(holding: DataFrame) -> DataFrame:
    """One row per term of a text: doc, term (lower case), start, end and whether it is ``inside`` personal data.

    Long texts are read in pieces that end where a word does, so that no word is cut.
    """
    pieces = holding.select("doc", "base", F.explode(matches(F.col("text"), PIECE)).alias("piece"))
    overlaps = lambda b, start, end: (b["start"] < end) & (b["end"] > start)
    own = F.filter("base", lambda b: overlaps(b, F.col("piece.start"), F.col("piece.end")))
    found = pieces.select("doc", own.alias("base"), F.col("piece.start").alias("at"), F.explode(matches(F.col("piece.value"), TERM)).alias("m"))
    start, end = F.col("at") + F.col("m.start"), F.col("at") + F.col("m.end")
    return found.select("doc", F.lower("m.value").alias("term"), start.alias("start"), end.alias("end"),
                        F.exists("base", lambda b: overlaps(b, start, end)).alias("inside"))


def _entities(holding: DataFrame) -> DataFrame:
    """Entities by document: doc, copies (rows of the document), entity, entity_documents.

    Entities that occur in the same documents have the same figures, so one stands for all of them.
    """
    values = F.array_distinct(F.transform("base", lambda b: b["value"]))
    entities = holding.select("doc", F.explode(values).alias("entity")).groupBy("doc", "entity").agg(F.count("*").alias("copies"))
    where = F.struct(*[F.bit_xor(F.xxhash64(F.lit(seed), "doc")).alias(f"h{seed}") for seed in (0, 1)])
    alike = entities.groupBy("entity").agg(F.sum("copies").alias("entity_documents"), where.alias("where"))
    return entities.join(alike.groupBy("where", "entity_documents").agg(F.min("entity").alias("entity")).drop("where"), "entity")


def disclosure(together: Column, term_documents: Column, entity_documents: Column, total: Column) -> Column:
    """How strongly a term reveals an entity: 1 if fully, 0 or less if not at all.

    The chance that a document with the term holds the entity is estimated as if one more document
    had the term and held the entity as often as any other. So a single document counts as evidence,
    and more documents count for more.
    """
    share = entity_documents / total
    chance = (together + share) / (term_documents + 1)
    return F.when(share < 1, 1 - F.log(chance) / F.log(share)).otherwise(0.0)


def _revealing(entities: DataFrame, mentions: DataFrame, term_counts: DataFrame, total: int, least: float) -> DataFrame:
    """``doc``, ``term`` and ``disclosure`` of the terms that reveal an entity of their document by ``least`` or more."""
    def judged(together: Column) -> Column:
        return disclosure(together, F.col("term_documents"), F.col("entity_documents"), F.lit(float(total)))

    # A term of more documents than this can't reveal even the most frequent entity.
    most = entities.agg(F.max("entity_documents")).first()[0] or 1
    rare = term_counts.where(F.col("term_documents") <= (most + 1) * (total / most) ** (1 - least))
    at_best = judged(F.least("term_documents", "entity_documents"))
    pairs = written(mentions.select("doc", "term").distinct().join(rare, "term").join(entities, "doc").where(at_best >= least), "term-pairs")
    joint = (pairs.groupBy("entity", "term", "entity_documents", "term_documents").agg(F.sum("copies").alias("together"))
             .select("entity", "term", judged(F.col("together")).alias("disclosure")).where(F.col("disclosure") >= least))
    return pairs.join(joint, ["entity", "term"]).groupBy("doc", "term").agg(F.max("disclosure").alias("disclosure"))


def personal_data(docs: DataFrame, generalise_from: float = 0.7, remove_from: float = 0.9) -> DataFrame:
    """Personal data and revealing terms of every document.

    Returns one row per input row: ``doc_id``, ``base`` (see :func:`base_spans`) and ``terms``, an
    array of (start, kind, end) with kind 'term' (generalise) or 'reveal' (remove). A term counts
    as revealing an entity if, over whole documents, their mutual information reaches the
    threshold's share of the entity's information (see :func:`disclosure`); entities of a single
    document are judged like all others. Every mention of the term in a document that holds the
    entity is listed, unless it is part of personal data itself. Term frequencies cover all
    documents. A null text has no personal data; a repeated row gets the same answer; other
    columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    rows = texts.select(F.struct("doc_id", F.xxhash64("text").alias("content")).alias("doc"), "text", base_spans(F.col("text")).alias("base"))
    found = written(rows.select("doc", "base", F.when(F.size("base") > 0, F.col("text")).alias("text")), "personal-data")
    holding = found.where(F.size("base") > 0)
    mentions = written(_mentions(holding).distinct(), "mentions")
    # Lower case after the search, as for mentions: it can split a word. The outer form of explode
    # doesn't search the texts once more to drop empty arrays.
    terms = F.split(F.lower(F.array_join(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), " ")), " ")
    term_counts = texts.select(F.explode_outer(F.array_distinct(terms)).alias("term")).groupBy("term").agg(F.count("*").alias("term_documents"))
    revealing = _revealing(written(_entities(holding), "entities"), mentions, term_counts, max(2, found.count()), generalise_from)
    spans = (mentions.where("not inside").join(revealing, ["doc", "term"])
             .groupBy("doc").agg(F.array_sort(F.collect_list(F.struct(
                 "start", F.when(F.col("disclosure") >= remove_from, "reveal").otherwise("term").alias("kind"), "end"))).alias("terms")))
    return found.select("doc", "base").join(spans, "doc", "left").select(
        "doc.doc_id", "doc.content", "base",
        F.coalesce("terms", F.array().cast("array<struct<start:int,kind:string,end:int>>")).alias("terms"))


def all_spans(base: str = "base", terms: str = "terms") -> Column:
    """Base and added spans in one array of (start, rank, end, kind), sorted."""
    names = F.array(*map(F.lit, PATTERNS))
    return F.array_sort(F.concat(
        F.transform(base, lambda b: F.struct(b["start"].alias("start"), b["rank"].alias("rank"), b["end"].alias("end"),
                                             F.get(names, b["rank"]).alias("kind"))),
        F.transform(terms, lambda t: F.struct(t["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), t["end"].alias("end"),
                                              t["kind"].alias("kind")))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; removed terms leave nothing."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == "reveal", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return (F.when(span["end"] <= done["at"], done)
                .when(span["start"] < done["at"], F.struct(span["end"].alias("at"), done["out"].alias("out")))
                .otherwise(F.struct(span["end"].alias("at"), F.concat(done["out"], before, mark).alias("out"))))

    return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms taken out of ``text``; ``n_chars`` follows.

    All columns and rows stay; texts without personal data are unchanged.
    """
    found = personal_data(docs).where(F.size("base") > 0).select(
        "doc_id", "content", all_spans().alias("spans")).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("text_key"))
    joined = keyed.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_key") == F.col("content")), "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redacted(F.col("row.text"), F.col("spans")))
    clean = joined.select("row", text.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
