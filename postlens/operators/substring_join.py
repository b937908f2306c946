"""Join posts to terms that occur as substrings of their text."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postlens.functions.arrays import flat_map
from postlens.operators.joins import lookup_join, prefilter
from postlens.scratch import materialize

# Terms within these limits are inlined into the query as a literal; the rest are joined.
SMALL_LIST_MAX_TERMS = 500
SHORT_TERM_BYTES = 500
# A search string's anchor (blocking key) is its rarest n-gram, using the largest of these lengths that fits.
ANCHOR_LENGTHS = (1, 2, 4, 8, 16)
# Approximate number of posts sampled to estimate n-gram frequencies. Affects performance only, never the result.
POST_SAMPLE_SIZE = 2_000


@dataclass(frozen=True)
class SearchSpec:
    """A search for a term's ``needle`` column in a post's ``text``, limited to prefixes if ``at_start``.

    Set ``common`` for text shared by many posts, such as an author name, to search each distinct value once.
    """

    needle: str
    text: Column
    at_start: bool = False
    common: bool = False


def join_terms(
    posts: DataFrame,
    terms: DataFrame,
    matches: Callable[[Column], Column],
    searches: Sequence[SearchSpec],
    short_list: int = SMALL_LIST_MAX_TERMS,
) -> DataFrame:
    """Return one row per post and term that satisfy ``matches(term)``, with ``term`` added as a struct.

    Posts are keyed by ``url``. ``matches`` must only accept pairs that one of the ``searches`` would find.

    A short term list is inlined and evaluated against each post without a shuffle. A long list, or
    just the oversized terms of a short one, is joined on anchor n-grams, which finds the same pairs
    without a cross join.
    """
    term_json = F.to_json(F.struct(*terms.columns))
    is_short = F.octet_length(term_json) <= SHORT_TERM_BYTES
    serialized_terms = [
        text
        for (text,) in terms.select(F.when(is_short, term_json)).take(short_list + 1)
    ]

    def match_inline(df: DataFrame) -> DataFrame:
        term_array = F.from_json(
            F.lit(f"[{','.join(filter(None, serialized_terms))}]"),
            ArrayType(terms.schema),
        )
        return df.withColumn("term", F.explode(F.filter(term_array, matches)))

    if len(serialized_terms) <= short_list and None not in serialized_terms:
        return match_inline(posts)
    posts = materialize(posts)

    def match_by_join(term_subset: DataFrame) -> DataFrame:
        return posts.join(
            find_candidate_pairs(posts, term_subset, searches), "url"
        ).where(matches(F.col("term")))

    return (
        match_by_join(terms)
        if len(serialized_terms) > short_list
        else match_inline(posts).unionByName(match_by_join(terms.where(~is_short)))
    )


def find_candidate_pairs(
    posts: DataFrame, terms: DataFrame, searches: Sequence[SearchSpec]
) -> DataFrame:
    """Return the distinct (``url``, ``term``) pairs where at least one search finds the term's anchor."""
    sample = posts.where(
        F.pmod(F.xxhash64("url"), F.lit(posts.count() // POST_SAMPLE_SIZE + 1)) == 0
    )
    candidates = []
    for needle_col in dict.fromkeys(search.needle for search in searches):
        column_searches = [search for search in searches if search.needle == needle_col]
        sample_texts = sample.select(
            F.explode(F.array(*(search.text for search in column_searches))).alias(
                "text"
            )
        )
        anchors = materialize(_select_rarest_anchors(terms, needle_col, sample_texts))
        # The number of offsets collected is bounded by the length of the longest search string.
        sizes, offsets = anchors.agg(
            F.collect_set(F.length("anchor")), F.collect_set("offset")
        ).first()
        candidates += [
            _match_anchors(
                posts, anchors, sizes or ANCHOR_LENGTHS[-1:], offsets or [0], search
            )
            for search in column_searches
        ]
    return reduce(DataFrame.union, candidates).distinct()


def _select_rarest_anchors(
    terms: DataFrame, needle_col: str, sample_texts: DataFrame
) -> DataFrame:
    """Return each ``term`` with its most selective ``anchor`` and the anchor's ``offset`` in the search string.

    An n-gram's cost estimates its candidate pairs: the ``sample_texts`` containing it times the terms that
    could use it. Names with a long common prefix are therefore anchored on an n-gram where they differ.
    """
    ngrams_by_size = (
        F.when(F.length(needle_col) >= size, _char_ngrams(needle_col, size))
        for size in ANCHOR_LENGTHS[::-1]
    )
    term = F.struct(*terms.columns).alias("term")
    term_ngrams = materialize(
        terms.select(
            term, F.posexplode(F.coalesce(*ngrams_by_size)).alias("offset", "anchor")
        )
    )
    text_ngrams = sample_texts.select(
        F.explode(F.array_distinct(_char_ngrams("text", *ANCHOR_LENGTHS))).alias(
            "anchor"
        )
    )
    occurrences = term_ngrams.select("anchor", F.lit(True).alias("in_term")).union(
        prefilter(text_ngrams, term_ngrams, "anchor").withColumn(
            "in_term", F.lit(False)
        )
    )
    cost = F.count_if("in_term") * (1 + F.count_if(~F.col("in_term")))
    scored_anchors = lookup_join(
        term_ngrams, occurrences.groupBy("anchor").agg(cost.alias("cost")), ["anchor"]
    )
    best_anchors = scored_anchors.groupBy("term").agg(
        F.min(F.struct("cost", "offset", "anchor")).alias("choice")
    )
    return best_anchors.select("term", "choice.anchor", "choice.offset")


def _match_anchors(
    posts: DataFrame,
    anchors: DataFrame,
    sizes: Sequence[int],
    offsets: list[int],
    search: SearchSpec,
) -> DataFrame:
    """Join post n-grams to ``anchors``, filtering out non-anchor n-grams map-side before any shuffle."""

    def ngrams_at(offset: Column) -> Column:
        return F.array(*(F.substr("text", offset + 1, F.lit(size)) for size in sizes))

    def find_matches(texts: DataFrame, key_col: str) -> DataFrame:
        ngrams = (
            flat_map(F.lit(offsets), ngrams_at)
            if search.at_start
            else _char_ngrams("text", *sizes)
        )
        text_ngrams = texts.select(
            key_col, F.explode_outer(F.array_distinct(ngrams)).alias("anchor")
        )
        return (
            prefilter(text_ngrams, anchors, "anchor")
            .join(anchors, "anchor")
            .select(key_col, "term")
        )

    texts = posts.select("url", search.text.alias("text"))
    if search.common:
        return texts.join(
            find_matches(texts.select("text").distinct(), "text"), "text"
        ).select("url", "term")
    return find_matches(texts, "url")


def _char_ngrams(column: str, *sizes: int) -> Column:
    return F.concat(
        *(
            F.regexp_extract_all(column, F.lit(f"(?s)(?=(.{{{size}}}))."))
            for size in sizes
        )
    )
