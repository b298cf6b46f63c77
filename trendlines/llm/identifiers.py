"""Removing personal identifiers and the terms that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. A word can reveal an identifier just as well: how strongly is estimated
from the corpus as the share of the identifier's information that the word
carries, ``PMI(word, identifier) / IC(identifier)``, from the numbers of
documents that hold either and both, wherever in them. Words above a first
threshold are replaced by their kind, above a second one they are removed, in
every document, with the identifier or without. This share alone would admit
commoner words the larger the corpus is, so at least half of a word's documents
must also hold the identifier. The documents that hold both must have the
identifier in different contexts and be no near copies of each other, so copies
of a passage prove nothing. All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlines.llm.spans import SPANS, located, row_key
from trendlines.session import write_table

# Patterns by kind. A match starts where a run of its characters starts, or
# where the match before it ended, and never gives characters back, so that
# long runs cost one scan. Numbers are matched by a digit first and looked at
# from behind it, as most characters are none.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){15,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Words have three or more letters or digits.
TERM = r"[\p{L}\p{N}]{3,}+"
# So many characters on either side of an identifier tell its contexts apart.
NEIGHBOURHOOD = 60
# Near copies agree on at least half of so many smallest hashes of three words in a row, of which a
# byte each is kept in one number. Pages that merely share a template agree on few.
SKETCH = 8
TERMS = "array<struct<start:int,end:int,share:double>>"
# Shares of an identifier's information from which a word is generalised, and removed.
GENERALISE = 0.8
REMOVE = 0.95
# Part of a revealing word's documents that hold the identifier, at least.
CERTAINTY = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    turned = F.reverse(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(turned, at, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid_ip(value: Column) -> Column:
    # A part is compared without leading zeros, so that no number is too long to read.
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def identifiers(text: Column) -> dict[str, Column]:
    """For each kind, the places and values of its identifiers in a text, in order."""
    none = F.array().cast(SPANS)

    def numbers(pattern: str) -> Column:
        # Few texts have any, and the others are read once instead of twice.
        return F.when(text.rlike(pattern), located(text, pattern)).otherwise(none)

    cards = F.filter(numbers(CARD), lambda s: F.length(s["value"]).between(16, 37))
    phones = F.when(text.contains("+"), located(text, PHONE)).otherwise(none)
    return {
        "email": F.when(text.contains("@"), located(text, EMAIL)).otherwise(none),
        "ip": F.filter(numbers(IP), lambda s: _valid_ip(s["value"])),
        "card": F.filter(cards, lambda s: F.length(_digits(s["value"])).between(16, 19) & _passes_luhn(_digits(s["value"]))),
        "phone": F.filter(phones, lambda s: F.length(_digits(s["value"])).between(8, 15)),
    }


def _term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _context(text: Column, span: Column) -> Column:
    """Hashes of an identifier, of the text around it and of the words in that."""
    start = F.greatest(span["start"] - NEIGHBOURHOOD, F.lit(0))
    before = F.substr(text, start + 1, span["start"] - start)
    after = F.substr(text, span["end"] + 1, F.lit(NEIGHBOURHOOD))
    # A word at the outer edge may be cut and is left out.
    left = F.when(start > 0, F.regexp_replace(before, r"^[\p{L}\p{N}]+", "")).otherwise(before)
    right = F.when(F.length(after) == NEIGHBOURHOOD, F.regexp_replace(after, r"[\p{L}\p{N}]++$", "")).otherwise(after)
    near = F.regexp_extract_all(F.concat(left, F.lit(" "), right), F.lit(TERM), F.lit(0))
    return F.struct(F.xxhash64(F.lower(span["value"])).alias("entity"), F.xxhash64(before, after).alias("context"),
                    F.array_distinct(F.transform(near, _term)).alias("near"))


def _replaced(text: Column, marks: Column) -> Column:
    """The text with each (start, end, mark) replaced by its mark, in order; overlapping ones become the first."""
    def replace(seen: Column, m: Column) -> Column:
        # What an earlier, overlapping mark covers is not repeated.
        fresh = m["start"] >= seen["at"]
        kept = F.when(fresh, F.concat(F.substr(text, seen["at"] + 1, m["start"] - seen["at"]), m["mark"])).otherwise("")
        return F.struct(F.greatest(seen["at"], m["end"]).alias("at"), F.concat(seen["done"], F.array(kept)).alias("done"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
    clean = F.aggregate(marks, first, replace,
                        lambda seen: F.concat(F.array_join(seen["done"], ""), F.substr(text, seen["at"] + 1, F.length(text))))
    return F.when(F.size(marks) > 0, clean).otherwise(text)


def _marked_as(mark: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(mark).alias("mark")))


def find_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Hashes of every row's identifiers and words, without texts.

    Columns: key_a and key_b, contexts (one for each identifier), spoken (the
    words outside identifiers in order) and words (the distinct ones).
    """
    text = F.col("text")
    source = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), *row_key(id_col, text_col))
    found = source.select("*", F.concat(*identifiers(text).values()).alias("own"))
    marked = found.select("*", F.array_sort(_marked_as(" ", F.col("own"))).alias("marks"))
    words = F.transform(F.regexp_extract_all(_replaced(text, F.col("marks")), F.lit(TERM), F.lit(0)), _term)
    return (marked.select("key_a", "key_b", F.transform("own", lambda s: _context(text, s)).alias("contexts"), words.alias("spoken"))
            .withColumn("words", F.array_distinct("spoken")))


def _sketch(spoken: Column) -> Column:
    """A byte each of the smallest hashes of three words in a row by several hash functions, as one number."""
    runs = F.transform(spoken, lambda w, i: F.xxhash64(w, F.get(spoken, i + 1), F.get(spoken, i + 2)))
    smallest = [F.array_min(F.transform(runs, lambda x, k=k: F.xxhash64(x, F.lit(k)))) for k in range(SKETCH)]
    return reduce(lambda packed, x: F.shiftleft(packed, 8).bitwiseOR(F.coalesce(x, F.lit(0)).bitwiseAND(255)), smallest, F.lit(0).cast("long"))


def _differ(sketch: Column) -> Column:
    """Whether a group's lowest and highest sketch differ in most of their bytes.

    Documents of two kinds differ in the first byte, so these two are of different kinds.
    """
    changed = F.min(sketch).bitwiseXOR(F.max(sketch))
    return reduce(add, [(F.shiftrightunsigned(changed, 8 * k).bitwiseAND(255) != 0).cast("int") for k in range(SKETCH)]) > SKETCH // 2


def disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = GENERALISE) -> DataFrame:
    """Words that reveal an identifier beyond the threshold: entity, term, share (up to 1)."""
    keys = ["key_a", "key_b"]
    every = find_words(docs, id_col, text_col)
    # Equal rows are one with a number of copies.
    found = write_table(every.where(F.size("contexts") > 0).groupBy(*keys)
                        .agg(F.first("contexts").alias("contexts"), F.first("words").alias("words"),
                             _sketch(F.first("spoken")).alias("sketch"), F.count(F.lit(1)).alias("copies")), "identifier-words")
    total = docs.count()

    def certainty(with_term: str) -> Column:
        return F.least(F.col("both") / F.col(with_term), F.lit(1.0))

    def share(with_term: str) -> Column:
        return 1 + F.log(certainty(with_term)) / F.log((total + 1) / F.col("with_entity"))

    def reveals(with_term: str) -> Column:
        return (certainty(with_term) >= CERTAINTY) & (share(with_term) >= threshold)

    mentions = found.select(*keys, "copies", F.inline("contexts"))
    # All contexts of an identifier in a document as one hash; a single context in all documents proves nothing.
    held = mentions.groupBy(*keys, "entity").agg(F.first("copies").alias("copies"), F.sort_array(F.collect_set("context")).alias("contexts"))
    several = (held.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.min("contexts").alias("least"), F.max("contexts").alias("most"))
               .where((F.col("least") != F.col("most")) | (F.size("most") > 1)).select("entity", "with_entity"))
    known = write_table(held.join(several, "entity").select(*keys, "entity", "with_entity", F.xxhash64("contexts").alias("mention")), "known-identifiers")
    # Words close to an identifier count in two contexts of one document too.
    close = (mentions.join(several, "entity").select("entity", "context", F.explode("near").alias("term"))
             .groupBy("entity", "term").agg((F.min("context") != F.max("context")).alias("close")).where("close"))
    # The halves of the sketch in turn decide which two documents are compared.
    turned = F.shiftleft("sketch", 32).bitwiseOR(F.shiftrightunsigned("sketch", 32))
    apart = (F.min("mention") != F.max("mention")) & (_differ(F.col("sketch")) | _differ(turned))
    pairs = (known.join(found.select(*keys, "copies", "sketch", "words"), keys)
             .select("entity", "with_entity", "mention", "sketch", "copies", F.explode("words").alias("term"))
             .groupBy("entity", "term").agg(F.first("with_entity").alias("with_entity"), F.sum("copies").alias("both"),
                                            apart.alias("apart"))
             .join(close, ["entity", "term"], "left").where(F.col("apart") | F.col("close")))
    # A word is in at least as many documents as it is in together with any identifier. Where this number
    # alone rules it out, as for common words, the pair is left out early.
    with_any = found.select("copies", F.explode("words").alias("term")).groupBy("term").agg(F.sum("copies").alias("with_any"))
    pairs = write_table(pairs.join(with_any, "term").where(reveals("with_any")).select("entity", "term", "both", "with_entity"), "term-pairs")
    # Every word is counted, each task's documents first, so that the work grows with the texts alone.
    # Before an inner explode Spark would look for rows without words, and so find the words of every text again.
    with_term = every.select(F.explode_outer("words").alias("term")).where(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    return pairs.join(with_term, "term").where(reveals("with_term")).select("entity", "term", share("with_term").alias("share"))


def _held_terms(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The distinct words of every row, in identifiers too: key_a, key_b, term."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), _term))
    # The keys come first, else every word would hash the whole text again.
    keyed = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    return keyed.select("key_a", "key_b", F.explode(words).alias("term"))


def revealing_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Revealing words of every document that has any, wherever they stand: key_a, key_b, revealed.

    A stored table with one row for each key; ``revealed`` maps hashes of words to shares.
    """
    revealed = write_table(disclosures(docs, id_col, text_col).groupBy("term").agg(F.max("share").alias("share")), "disclosures")
    held = _held_terms(docs, id_col, text_col).join(revealed, "term")
    return write_table(held.groupBy("key_a", "key_b").agg(F.map_from_entries(F.collect_set(F.struct("term", "share"))).alias("revealed")), "revealing-terms")


def _places(text: Column, revealed: Column, own: Column) -> Column:
    """Places of revealing words in a text; words inside an identifier are part of it and not listed."""
    written = F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0))), lambda w: F.map_contains_key(revealed, _term(w)))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(written, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    outside = F.filter(located(text, pattern), lambda w: ~F.exists(own, lambda s: (s["start"] < w["end"]) & (s["end"] > w["start"])))
    placed = F.transform(outside, lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.element_at(revealed, _term(w["value"])).alias("share")))
    return F.when(revealed.isNotNull(), placed).otherwise(F.array().cast(TERMS))


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row as doc, its text, its identifiers by kind and its revealing words as terms."""
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[text_col].alias("text"), *row_key(id_col, text_col))
    # Rows that share a key are equal, so each finds the words of its key once.
    joined = whole.join(revealing_terms(docs, id_col, text_col), ["key_a", "key_b"], "left")
    found = joined.select("doc", "text", "revealed", *[c.alias(kind) for kind, c in identifiers(F.coalesce("text", F.lit(""))).items()])
    return found.select("doc", "text", *KINDS, _places(F.col("text"), F.col("revealed"), F.concat(*KINDS)).alias("terms"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Everything to sanitise in every row: id_col, email, ip, card, phone, terms.

    Each kind is an array of (start, end, value) in code points, ``terms`` one of
    (start, end, share). Null and empty texts have empty arrays, and repeated
    rows give repeated rows.
    """
    return _scanned(docs, id_col, text_col).select(F.col("doc").getField(id_col).alias(id_col), *KINDS, "terms")


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with identifiers and revealing words replaced; other columns stay.

    Identifiers become their kind in angle brackets, such as ``<email>``;
    overlapping ones become one. Revealing words become ``<number>``, ``<name>``
    or ``<word>``, the strongest ones ``<removed>``. Null texts stay null.
    """
    text = F.col("text")

    def kind_of(t: Column) -> Column:
        word = F.substr(text, t["start"] + 1, t["end"] - t["start"])
        return (F.when(t["share"] >= REMOVE, "<removed>").when(word.rlike(r"^\p{N}"), "<number>")
                .when(word.rlike(r"^\p{Lu}"), "<name>").otherwise("<word>"))

    words = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), kind_of(t).alias("mark")))
    marks = F.array_sort(F.concat(*[_marked_as(f"<{kind}>", F.col(kind)) for kind in KINDS], words))
    marked = _scanned(docs, id_col, text_col).select("doc", "text", marks.alias("marks"))
    cleaned = marked.select("doc", _replaced(text, F.col("marks")).alias("clean"))
    return cleaned.select(*[F.col("clean").alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns])
