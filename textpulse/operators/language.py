"""Lexicon-based language analysis as Spark jobs.

Texts are split by a regular expression inside the JVM.  Jobs that return or
count tokens explode them to one row each and join these with small cleaned
lexicons (which Spark broadcasts below its size threshold).  Jobs that return one
record per text keep its tokens in one array and look them up there, so that no
text has to be put together again.

Tags are only as good as the lexicon: a token missing from it falls back to
simple shape rules (numbers, punctuation) and otherwise to NOUN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.patterns import LETTER_DIGIT_RUN, TOKEN
from textpulse.operators.token_arrays import look_up, running_sums
from textpulse.sources.tables import materialize

TOKEN_STRUCT = "struct<pos:int,token:string,tag:string,begin_offset:int>"
ENTITY_STRUCT = "struct<begin_offset:int,name:string,type:string>"
# What a name can be looked up by: a run of letters and digits, or one other character.
NAME_WORD = LETTER_DIGIT_RUN + r"|[^\p{L}\p{N}\s]"
# Longest list of names to broadcast; at 100 bytes a name about 100 MB.
BROADCAST_NAMES = 1_000_000


def utf16_length(col: Column) -> Column:
    """Length of a string in UTF-16 code units."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def find_matches(texts: DataFrame, id_col: str, text_col: str, pattern: str | Column, keep: list[str] | None = None) -> DataFrame:
    """The regex matches of each text in one array: id, keep, matches (token, begin_offset, gap, next_gap).

    ``gap`` and ``next_gap`` are the text from the previous match and to the next one.
    ``begin_offset`` counts UTF-16 units before the match.
    """
    keep = keep or []
    pattern = F.lit(pattern)
    split = texts.select(id_col, *keep, F.regexp_extract_all(F.col(text_col), pattern, 0).alias("_tokens"),
                         F.split(F.col(text_col), pattern, -1).alias("_gaps"))
    widths = F.zip_with("_tokens", F.slice("_gaps", 1, F.size("_tokens")), lambda t, g: utf16_length(t) + utf16_length(g))
    ended = split.withColumn("_ends", running_sums(F.coalesce(widths, F.array().cast("array<int>"))))
    return ended.select(id_col, *keep, F.transform("_tokens", lambda t, i: F.struct(
        t.alias("token"), (F.get("_ends", i) - utf16_length(t)).alias("begin_offset"),
        F.get("_gaps", i).alias("gap"), F.get("_gaps", i + 1).alias("next_gap"))).alias("matches"))


def lower_tokens() -> Column:
    """The lower-cased tokens of an array ``matches`` (see :func:`find_matches`); an empty array if that is NULL."""
    return F.coalesce(F.transform("matches", lambda m: F.lower(m["token"])), F.array().cast("array<string>"))


def explode_matches(texts: DataFrame, id_col: str, text_col: str, pattern: str | Column,
                    with_offsets: bool = True, keep: list[str] | None = None) -> DataFrame:
    """One row per regex match in each text: id, pos (from 0), token[, begin_offset, gap, next_gap] (see :func:`find_matches`).

    Texts that are NULL or have no match yield no rows.
    """
    keep = keep or []
    if not with_offsets:
        return texts.select(id_col, *keep, F.posexplode(F.regexp_extract_all(F.col(text_col), F.lit(pattern), 0)).alias("pos", "token"))
    # A plain posexplode would make Spark compute the matches once more, to drop texts without any beforehand.
    return find_matches(texts, id_col, text_col, pattern, keep).select(
        id_col, *keep, F.posexplode_outer("matches").alias("pos", "m")).where(F.col("pos").isNotNull()).select(
        id_col, *keep, "pos", "m.*")


def fallback_tag(token: Column) -> Column:
    """Tag of a token missing from the lexicon: NUM, PUNCT or NOUN."""
    return (
        F.when(token.rlike(r"\A\p{N}+\z"), F.lit("NUM"))
        .when(token.rlike(r"\A[^\p{L}\p{N}#]\z"), F.lit("PUNCT"))
        .otherwise(F.lit("NOUN"))
    )


def tag_tokens(posts: DataFrame, tag_lexicon: DataFrame, id_col: str = "message_id",
               text_col: str = "text", with_offsets: bool = True,
               keep: list[str] | None = None) -> DataFrame:
    """Tokens with part-of-speech tags: id, pos, token, tag[, begin_offset].

    ``tag_lexicon`` must already be clean (one tag per lower-cased term, see
    :func:`textpulse.operators.lexicons.clean_tag_lexicon`).  ``keep`` lists
    post columns carried onto every token row (for example ``publish_ts``).
    """
    keep = keep or []
    tokens = explode_matches(posts, id_col, text_col, TOKEN, with_offsets=with_offsets, keep=keep)
    lex = tag_lexicon.select(F.col("term").alias("_term"), F.col("tag").alias("_tag"))
    joined = tokens.join(lex, F.lower(F.col("token")) == F.col("_term"), "left")
    cols = [id_col, *keep, "pos", "token", F.coalesce(F.col("_tag"), fallback_tag(F.col("token"))).alias("tag")]
    if with_offsets:
        cols.append("begin_offset")
    return joined.select(*cols)


def tagged_arrays(texts: DataFrame, lexicon: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The tokens of each text in one array: keep, tokens (token, tag and the lexicon's other columns).

    ``lexicon`` has each lower-cased ``term`` once, with a ``tag`` that may be
    NULL.  A text without tokens has an empty array.
    """
    found = texts.select(*keep, F.coalesce(F.regexp_extract_all(text_col, F.lit(TOKEN), 0), F.array().cast("array<string>")).alias("_found"))
    known = found.withColumn("_known", look_up(F.transform("_found", F.lower), lexicon))
    others = [c for c in lexicon.columns if c not in ("term", "tag")]
    return known.select(*keep, F.zip_with("_found", "_known", lambda t, k: F.struct(
        t.alias("token"), F.coalesce(k["tag"], fallback_tag(t)).alias("tag"), *[k[c].alias(c) for c in others])).alias("tokens"))


def is_clean_noun(term: Column) -> Column:
    """The noun-branch cleaning: drop '#' and anything starting with 'http' (case-sensitive)."""
    return (term != F.lit("#")) & ~term.startswith("http")


def word_neighbours(posts: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Words and how often two of them stand side by side: (term, occurrences) and (a, b, n) with a < b.

    Words are the lower-cased tokens made only of letters; whatever stands
    between two words is skipped.  A word beside itself is no pair.
    """
    words = F.transform(F.filter(F.regexp_extract_all(text_col, F.lit(TOKEN), 0), lambda t: t.rlike(r"\A\p{L}+\z")), F.lower)
    return neighbours(posts.select(words.alias("words")))


def neighbours(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of the arrays ``words`` and how often two different ones are next to each other, as in :func:`word_neighbours`."""
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                       lambda a, b: F.struct(F.least(a, b).alias("a"), F.when(b.isNotNull(), F.greatest(a, b)).alias("b")))
    return (lists.select(F.explode("words").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("occurrences")),
            lists.select(F.inline(pairs)).where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))


def polarity(weights: Column) -> Column:
    """Aggregate: sum of weights over sum of absolute weights, 0 without hits, as FLOAT."""
    total = F.sum(weights)
    scale = F.sum(F.abs(weights))
    return F.coalesce(F.when(scale != 0, total / scale), F.lit(0.0)).cast("float")


def token_lookup(texts: DataFrame, lexicon: DataFrame, id_col: str, text_col: str, keep: list[str]) -> DataFrame:
    """Tokens with the lexicon's columns: id, keep, pos, token, ...; a text without tokens has one row with a NULL token."""
    tokens = texts.select(id_col, *keep, F.posexplode_outer(F.regexp_extract_all(text_col, F.lit(TOKEN), 0)).alias("pos", "token"))
    return tokens.join(lexicon.withColumnRenamed("term", "_term"), F.lower("token") == F.col("_term"), "left").drop("_term")


def score_sentiment(posts: DataFrame, sentiment_lexicon: DataFrame, id_col: str = "message_id",
                    text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One polarity score in [-1, 1] per text (0 when no token hits the lexicon), with the columns ``keep``."""
    keep = keep or []
    return token_lookup(posts, sentiment_lexicon.select("term", "weight"), id_col, text_col, keep).groupBy(id_col, *keep).agg(
        polarity(F.col("weight")).alias("sentiment"))


def names_by_word(gazetteer: DataFrame) -> DataFrame:
    """Each name under one word to look it up by: word, name, type, pattern (the name as a regular expression).

    The word is the name's longest run of letters and digits, which few texts
    hold by chance; a name without any stands under its first character.
    """
    runs = F.regexp_extract_all("name", F.lit(LETTER_DIGIT_RUN), 0)
    longest = F.array_max(F.transform(runs, lambda run: F.struct(F.length(run).alias("n"), run.alias("run"))))["run"]
    return gazetteer.where(F.length("name") > 0).select(
        F.coalesce(longest, F.substring("name", 1, 1)).alias("word"), "name", "type",
        F.regexp_replace("name", r"([^\p{L}\p{N}])", r"\\$1").alias("pattern"))


def named_texts(texts: DataFrame, gazetteer: DataFrame, id_col: str, text_col: str, keep: list[str]) -> DataFrame:
    """Texts that hold gazetteer names, with an array ``names`` of these (name, type, pattern).

    Each distinct word of a text looks up its names, and the rest of a name is
    checked in place.  Lists of up to BROADCAST_NAMES names are broadcast, and texts
    stay where they are.  For longer lists only words and ids are joined, from a
    staged copy of the texts, and the names found come back to the texts.
    """
    names = names_by_word(gazetteer)
    words = F.explode(F.array_distinct(F.regexp_extract_all(text_col, F.lit(NAME_WORD), 0))).alias("word")
    found = F.collect_set(F.struct("name", "type", "pattern")).alias("names")
    if gazetteer.limit(BROADCAST_NAMES + 1).count() <= BROADCAST_NAMES:
        held = texts.select(id_col, *keep, text_col, words).join(F.broadcast(names), "word").where(
            F.contains(text_col, "name"))
        return held.groupBy(id_col, *keep).agg(F.first(text_col).alias(text_col), found)
    staged = materialize(texts.select(id_col, *keep, text_col))
    listed = staged.select(id_col, words).join(names, "word").groupBy(id_col).agg(found)
    return staged.join(listed, id_col).withColumn(
        "names", F.filter("names", lambda n: F.contains(F.col(text_col), n["name"]))).where(F.size("names") > 0)


def entity_mentions(posts: DataFrame, gazetteer: DataFrame, id_col: str = "message_id",
                    text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Gazetteer mentions: id, begin_offset, name, type (longest match first, no overlap).

    A mention has no letter or digit right before or after it.  The names that a
    text holds become one pattern, longest first, which finds the mentions from
    left to right.
    """
    keep = keep or []
    held = named_texts(posts, gazetteer, id_col, text_col, keep)
    longest_first = F.transform(F.array_sort(F.transform(
        "names", lambda n: F.struct((-F.length(n["name"])).alias("order"), n["pattern"].alias("pattern")))), lambda n: n["pattern"])
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(longest_first, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    types = F.map_from_entries(F.transform("names", lambda n: F.struct(n["name"], n["type"])))
    found = explode_matches(held.withColumn("_pattern", pattern).withColumn("_types", types), id_col, text_col,
                            F.col("_pattern"), keep=[*keep, "_types"])
    return found.select(id_col, *keep, "begin_offset", F.col("token").alias("name"),
                        F.element_at("_types", F.col("token")).alias("type"))


def mention_sentiment(posts: DataFrame, gazetteer: DataFrame, sentiment_lexicon: DataFrame, reach: int = 5,
                      id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Polarity around each gazetteer mention: id, begin_offset, name, sentiment (double).

    A mention's context is the last ``reach`` tokens that end before it and the
    first ``reach`` that start after it.  Tokens and mentions are lined up by
    offset, where running counts give each mention its neighbours' positions,
    so no mention is compared with all tokens of a long text.
    """
    found = entity_mentions(posts, gazetteer, id_col, text_col).select(id_col, "begin_offset", "name")
    tokens = explode_matches(posts.join(found.select(id_col), id_col, "left_semi"), id_col, text_col, TOKEN)
    # At one offset, tokens that end come first, then mentions, then tokens that begin.
    end_of_token = F.col("begin_offset") + utf16_length(F.col("token"))
    end_of_name = F.col("begin_offset") + utf16_length(F.col("name"))
    no_mention = F.lit(None).cast("struct<begin_offset:int,name:string>")
    marks = tokens.select(id_col, no_mention.alias("mention"), F.explode(F.array(
        F.struct(end_of_token.alias("at"), F.lit(0).alias("order")),
        F.struct(F.col("begin_offset").alias("at"), F.lit(2).alias("order")))).alias("mark")).unionByName(
        found.select(id_col, F.struct("begin_offset", "name").alias("mention"), F.explode(F.array(
            F.struct(F.col("begin_offset").alias("at"), F.lit(1).alias("order")),
            F.struct(end_of_name.alias("at"), F.lit(1).alias("order")))).alias("mark")))
    line = Window.partitionBy(id_col).orderBy("mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = marks.select(id_col, "mention", F.count_if(F.col("mark.order") == 0).over(line).alias("ended"),
                          F.count_if(F.col("mark.order") == 2).over(line).alias("begun")).where(F.col("mention").isNotNull())
    # Both counts grow along the line: the smaller ones belong to the mention's start, the larger ones to its end.
    sides = places.groupBy(id_col, "mention").agg(F.min("ended").alias("before"), F.max("begun").alias("after"))
    near = sides.select(id_col, "mention", F.explode(F.concat(
        F.sequence(F.col("before") - reach, F.col("before") - 1),
        F.sequence(F.col("after"), F.col("after") + reach - 1))).alias("pos"))
    weights = tokens.join(sentiment_lexicon.select("term", "weight"), F.lower("token") == F.col("term")).select(
        id_col, "pos", F.col("weight").cast("double").alias("weight"))
    total = F.sum("weight")
    return near.join(weights, [id_col, "pos"], "left").groupBy(id_col, "mention").agg(
        F.when(F.abs(total) > 1e-9, total / F.sum(F.abs("weight"))).otherwise(0.0).alias("sentiment")).select(
        id_col, "mention.begin_offset", "mention.name", "sentiment")


def analyze_texts(texts: DataFrame, tag_lexicon: DataFrame, sentiment_lexicon: DataFrame | None = None,
                  id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One record per text: id, nouns, adjs (text order, duplicates and case kept) and, with a sentiment lexicon, sentiment.

    Each text is split into tokens once and stays in its row.
    """
    lexicon = tag_lexicon.select("term", "tag")
    if sentiment_lexicon is not None:
        lexicon = lexicon.join(sentiment_lexicon.select("term", F.col("weight").cast("double").alias("weight")), "term", "full")
    tokens = tagged_arrays(texts, lexicon, text_col, [id_col])

    def listed(tag: str) -> Column:
        return F.transform(F.filter("tokens", lambda t: t["tag"] == tag), lambda t: t["token"]).alias(tag.lower() + "s")

    record = [listed("NOUN"), listed("ADJ")]
    if sentiment_lexicon is not None:
        weights = F.filter(F.col("tokens.weight"), lambda w: w.isNotNull())
        total = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
        scale = F.aggregate(weights, F.lit(0.0), lambda a, w: a + F.abs(w))
        record.append(F.when(scale != 0, total / scale).otherwise(0.0).cast("float").alias("sentiment"))
    return tokens.select(id_col, *record)


def terms_by_tag(texts: DataFrame, tag_lexicon: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Two rows per text, (NOUN, nouns) and (ADJ, adjectives), lists in text order."""
    lists = analyze_texts(texts, tag_lexicon, None, id_col, text_col)
    return lists.select(id_col, F.expr("stack(2, 'NOUN', nouns, 'ADJ', adjs)").alias("tag", "terms"))


def annotate_texts(texts: DataFrame, tag_lexicon: DataFrame, sentiment_lexicon: DataFrame,
                   gazetteer: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Tokens, polarity and entities per text in one record, plus an ``error`` column.

    Every step is a total SQL expression (``try_*`` parsing, no raising
    casts), so one odd text cannot fail the job; a text that cannot be
    analysed (NULL text) gets an error message and NULL fields.
    """
    ok = texts.where(F.col(text_col).isNotNull())
    found = find_matches(ok, id_col, text_col, TOKEN)
    known = found.withColumn("_known", look_up(lower_tokens(), tag_lexicon.select("term", "tag")))
    token_lists = known.select(id_col, F.transform("matches", lambda m, i: F.struct(
        i.alias("pos"), m["token"].alias("token"), F.coalesce(F.get("_known", i)["tag"], fallback_tag(m["token"])).alias("tag"),
        m["begin_offset"].alias("begin_offset"))).alias("tokens"))
    entities = entity_mentions(ok, gazetteer, id_col, text_col).groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct("begin_offset", "name", "type"))).alias("entities")
    )
    scores = score_sentiment(ok, sentiment_lexicon, id_col, text_col)
    failed = F.col(text_col).isNull()
    return (
        texts.select(id_col, text_col)
        .join(token_lists, id_col, "left")
        .join(scores, id_col, "left")
        .join(entities, id_col, "left")
        .select(
            id_col,
            F.when(~failed, F.coalesce("tokens", F.array().cast(f"array<{TOKEN_STRUCT}>"))).alias("tokens"),
            F.when(~failed, F.coalesce("sentiment", F.lit(0.0).cast("float"))).alias("sentiment"),
            F.when(~failed, F.coalesce("entities", F.array().cast(f"array<{ENTITY_STRUCT}>"))).alias("entities"),
            F.when(failed, F.lit("text is missing")).alias("error"),
        )
    )
