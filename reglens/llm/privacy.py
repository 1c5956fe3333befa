"""Information-theoretic sanitisation of personal data.

Four kinds of personal data are found by their form: e-mail addresses, IP
addresses, card numbers and phone numbers.  Removing them is not enough when the
words beside them give them away, such as the name of an address's owner.  How
strongly a term reveals an entity is estimated from the whole corpus: with
``P(e)`` the share of the entity among all words and ``P(e|t)`` the share of the
term's occurrences that stand beside the entity, the term discloses

    log2(P(e|t) / P(e))  of the entity's  -log2(P(e))  bits.

A term that discloses more than the threshold share of them gives the entity
away wherever it stands, so each of its occurrences in any text is generalised
like the entity.  Everyday words occur in too many other places to disclose
anything.  Most entities occur once or twice, so ``P(e|t)`` is smoothed with how
often the term stands beside any entity of the same kind.

A rare word may stand beside an entity by chance.  An owner's name comes back in
the same document, while a chance neighbour is mostly found in others.  So most of
a term's occurrences must lie in documents where it stands beside an entity.

Everything is a DataFrame expression.  Texts are scanned where they lie; only
hashes, counts and spans are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reglens.llm.joins import broadcast_within
from reglens.session import persist

#: Runs are possessive and begin where no earlier start could hold them (or where
#: the last match ended), so that long runs cost one pass and no deep recursion.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}
KINDS = tuple(LABELS)
TERM = r"\p{L}{3,}+"
#: Terms beside an entity: so many on either side, within so many characters.
REACH, REACH_CHARS = 3, 64
#: Occurrences that the smoothing of a share counts for.
PRIOR = 1.0
#: Disclosing terms (eight bytes each) that every executor can hold.
BROADCAST_TERMS = 1_000_000


def _luhn(digits: Column) -> Column:
    """Whether a card number's digits pass the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


#: Matches whose places are added up together.
BLOCK_MATCHES = 256


def _spans(text: Column, pattern: str | Column) -> Column:
    """Matches of a pattern in order: ``start`` and ``end`` (code points, end
    exclusive), the ``match``, and the text ``before`` it since the last one.

    A split leaves what lies between the matches, so lengths give the places.
    They are added up in blocks: growing one array by each match would copy it
    as often as a text has matches.
    """
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(between.alias("before"), matches.alias("match"))
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(BLOCK_MATCHES)),
                         lambda first: F.slice(pieces, first, BLOCK_MATCHES))
    sized = F.transform(blocks, lambda block: F.struct(block.alias("block"), F.aggregate(
        block, F.lit(0), lambda n, x: n + F.length(x["before"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("size")))
    started = F.aggregate(sized, F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<int>)").alias("starts")), lambda s, x: F.struct(
        (s["at"] + x["size"]).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")))["starts"]
    return F.flatten(F.zip_with(sized, started, lambda x, start: _placed(x["block"], start)))


def _placed(pieces: Column, start: Column) -> Column:
    """Spans of one block of pieces that begins at ``start``."""
    placed = F.aggregate(
        pieces,
        F.struct(start.alias("at"), F.expr(
            "CAST(array() AS array<struct<start:int,end:int,match:string,before:string>>)").alias("found")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["before"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.concat(s["found"], F.array(F.struct(
                (s["at"] + F.length(x["before"])).alias("start"),
                (s["at"] + F.length(x["before"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("end"),
                x["match"].alias("match"), x["before"].alias("before")))).alias("found")))
    # The last one is what follows the last match.
    return placed["found"]


def _with_context(kind: str, found: Column) -> Column:
    """The valid spans of a kind with the text on either side."""
    spans = F.transform(found, lambda x, i: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["match"].alias("match"),
        F.right(x["before"], F.lit(REACH_CHARS)).alias("before"),
        F.left(F.get(found, i + 1)["before"], F.lit(REACH_CHARS)).alias("after")))
    return F.filter(spans, lambda x: x["match"].isNotNull() & _valid(kind, x["match"]))


def find_personal_data(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with the columns ``email``, ``ip``, ``card`` and ``phone``: arrays
    of spans with their ``start``, ``end``, ``match``, and the text ``before``
    and ``after`` (up to ``REACH_CHARS`` characters, not past another match)."""
    hint = {"email": "@", "phone": "+"}
    found = docs
    for kind, pattern in PATTERNS.items():
        present = text.contains(hint[kind]) if kind in hint else text.rlike("[0-9]")
        found = found.withColumn(f"__{kind}", F.when(present, _spans(text, pattern)))
    for kind in PATTERNS:
        found = found.withColumn(kind, F.coalesce(_with_context(kind, F.col(f"__{kind}")), F.expr(
            "CAST(array() AS array<struct<start:int,end:int,match:string,before:string,after:string>>)")))
    return found.drop(*[f"__{kind}" for kind in PATTERNS])


def _terms_beside(found: DataFrame) -> DataFrame:
    """One row for each term beside an entity: the document's ``__row``, the
    entity's ``kind``, and hashes of ``entity`` and ``term``."""
    def entities_of(kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(
            F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), x["match"]).alias("entity"),
            x["before"].alias("before"), x["after"].alias("after")))

    entities = F.flatten(F.array(*map(entities_of, PATTERNS)))
    each = (found.select("__row", F.explode(entities).alias("e")).select("__row", "e.*")
                 .withColumns({"b": _spans(F.col("before"), TERM), "a": _spans(F.col("after"), TERM)}))
    # A term at the cut may be the rest of a longer word.
    before = F.filter("b", lambda x: x["match"].isNotNull() & ((x["start"] > 0) | (F.length("before") < REACH_CHARS)))
    after = F.filter("a", lambda x: x["match"].isNotNull() & (
        (x["end"] < F.length("after")) | (F.length("after") < REACH_CHARS)))
    beside = F.concat(F.slice(F.reverse(before), 1, REACH), F.slice(after, 1, REACH))
    return each.select("__row", "kind", "entity", F.explode(beside).alias("t")).select(
        "__row", "kind", "entity", F.xxhash64(F.lower("t.match")).alias("term"))


def _words(text: Column) -> Column:
    """The words of a text as written, without those inside e-mail addresses."""
    outside = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.split(outside, r"\P{L}+")


def disclosing_terms(beside: DataFrame, text: DataFrame, threshold: float) -> DataFrame:
    """Hashes of each ``term`` that gives away more than the share ``threshold``
    of the information of an entity it stands beside.

    ``text`` has the corpus in its one column.
    """
    words = persist(text.select(F.explode(_words(F.col(text.columns[0]))).alias("w")).where("w != ''")
                        .groupBy(F.xxhash64(F.lower("w")).alias("term")).agg(F.count(F.lit(1)).alias("n_term")))
    total = words.agg(F.sum("n_term")).first()[0] or 0
    pairs = persist(beside.groupBy("kind", "entity", "term").agg(F.count(F.lit(1)).alias("n_both")))
    entities = beside.groupBy("entity").agg(F.count_distinct("__row").alias("n_entity"), F.count(F.lit(1)).alias("n_beside"))
    kinds = pairs.groupBy("kind").agg(F.sum("n_both").alias("n_kind"))
    terms = pairs.groupBy("kind", "term").agg(F.sum("n_both").alias("n_near")).join(words, "term")
    known = pairs.join(terms, ["kind", "term"]).join(entities, "entity").join(F.broadcast(kinds), "kind")
    near = (F.col("n_near") + PRIOR * F.col("n_kind") / F.lit(total)) / (F.col("n_term") + PRIOR)
    of_kind = F.col("n_beside") / (F.col("n_kind") + PRIOR)
    given = F.least(F.lit(1.0), (F.col("n_both") + PRIOR * near * of_kind) / (F.col("n_term") + PRIOR))
    bits = -F.log2(F.col("n_entity") / F.greatest(F.lit(total), F.col("n_entity") + 1))
    return known.where(bits + F.log2(given) > threshold * bits).select("term").distinct()


def terms_at_home(named: DataFrame, beside: DataFrame) -> DataFrame:
    """Each ``term`` with most of its occurrences in documents where it stands
    beside an entity.

    ``named`` has the occurrences ``n`` of each ``term`` in each document
    (``__of``), and ``beside`` the documents (``__row``) where it has an entity
    beside it.
    """
    met = beside.select(F.col("__row").alias("__of"), "term", F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("met"))
    return (named.select("__of", "term", "n", F.lit(0).alias("met")).union(met)
                 .groupBy("__of", "term").agg(F.sum("n").alias("n"), F.max("met").alias("met"))
                 .groupBy("term").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("met")).alias("n_met"))
                 .where(F.col("n_met") * 2 > F.col("n")).select("term"))


def _found_with_terms(docs: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    """Each row of ``docs`` as ``__doc``, with its spans by kind."""
    whole = docs.select(F.struct("*").alias("__doc"))
    text = F.coalesce(F.col("__doc")[text_col], F.lit(""))
    row = F.struct(F.col("__doc")[id_col].alias("id"), F.xxhash64(text).alias("hash"))
    beside = persist(_terms_beside(find_personal_data(whole.withColumn("__row", row), text)))
    disclosing = broadcast_within(disclosing_terms(beside, docs.select(text_col), threshold), BROADCAST_TERMS)
    words = whole.select(row.alias("__of"), F.explode(_words(text)).alias("w"))
    named = persist(words.where(F.length("w") >= 3).join(disclosing, F.xxhash64(F.lower("w")) == F.col("term"))
                         .groupBy("__of", "term").agg(F.count(F.lit(1)).alias("n"), F.collect_set("w").alias("forms")))
    named = (named.join(broadcast_within(terms_at_home(named, beside), BROADCAST_TERMS), "term")
                  .groupBy("__of").agg(F.flatten(F.collect_list("forms")).alias("__terms")))
    found = find_personal_data(whole.join(broadcast_within(named), row.eqNullSafe(F.col("__of")), "left"), text)
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("__terms", "|"), F.lit(r")(?!\p{L})"))
    # Addresses are replaced as a whole, with any term inside.
    terms = F.filter(_spans(text, pattern), lambda x: x["match"].isNotNull() & ~F.exists(
        "email", lambda e: (e["start"] < x["end"]) & (x["start"] < e["end"])))
    return found.withColumn("term", F.when(F.col("__terms").isNotNull(), terms).otherwise(F.expr(
        "CAST(array() AS array<struct<start:int,end:int,match:string,before:string>>)"))).select("__doc", *KINDS)


def _written(kind: str) -> Column:
    return F.transform(kind, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))


def personal_data(docs: DataFrame, threshold: float = 0.9, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The personal data in every whole text, with the terms that disclose it.

    Returns ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``n_term``, ``base_sha256`` (of the comma-joined ``kind:start:end`` of the
    four kinds found by form) and ``spans`` (the same text for all kinds).
    Places are code points, ends exclusive.  NULL and empty texts have no
    spans.  Repeated rows have the same spans, and count as often as they
    occur.  Other columns are ignored.
    """
    found = _found_with_terms(docs, id_col, text_col, threshold)
    base = F.array_join(F.flatten(F.array(*map(_written, PATTERNS))), ",")
    return found.select(
        F.col("__doc")[id_col].alias(id_col), *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(base, 256).alias("base_sha256"),
        F.array_join(F.flatten(F.array(*map(_written, KINDS))), ",").alias("spans"))


def sanitise(docs: DataFrame, threshold: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms in the text replaced by
    their kind, such as ``[EMAIL]``.  Where spans overlap, the first decides and
    covers all of them.  Texts without spans, NULL ones too, stay as they are."""
    found = _found_with_terms(docs, id_col, text_col, threshold)

    def labelled(kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), F.lit(LABELS[kind]).alias("label")))

    spans = F.array_sort(F.flatten(F.array(*map(labelled, KINDS))))
    text = F.col("__doc")[text_col]
    rewritten = F.aggregate(
        "__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.when(x["start"] < s["at"], F.struct(F.greatest(s["at"], x["end"]).alias("at"), s["out"].alias("out")))
        .otherwise(F.struct(x["end"].alias("at"), F.concat(
            s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), x["label"]).alias("out"))),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    clean = F.when(F.size("__spans") > 0, rewritten).otherwise(text)
    return found.select("__doc", spans.alias("__spans")).select(
        *[(clean if c == text_col else F.col("__doc")[c]).alias(c) for c in docs.columns])
