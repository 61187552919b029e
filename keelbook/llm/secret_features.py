"""Feature extraction for the secret classifier, using only built-in Spark functions.

Some features are computed directly from the candidate value. The rest come from terms: the value's
character 4-grams, the words in its path, the preceding word and the surrounding words. Terms are
hashed and looked up in a single weight table, which holds the n-gram dictionary and the words that
are predictive in the labelled findings. Only whole words match, so `latest` does not match `test`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelbook.llm.steps import settle

# A word is significant if the secret rate of its findings differs from the base rate by at least
# this effect size and this many standard errors. All other words are treated as unseen.
_MIN_EFFECT_SIZE = 0.2
_MIN_Z_SCORE = 3.5


def _match_ratio_sql(pattern: str) -> str:
    return f"regexp_count(value, r'{pattern}') / greatest(length(value), 1)"


def _words_sql(text_expr: str) -> str:
    """Return SQL that splits text into lowercase words, including at `camelCase` boundaries."""
    words = rf"regexp_extract_all({text_expr}, r'\p{{Lu}}+(?!\p{{Ll}})|\p{{L}}[\p{{L}}&&\P{{Lu}}]*', 0)"
    return f"transform({words}, word -> lower(word))"


def _char_ngrams_sql(text_expr: str) -> str:
    """Return SQL that extracts all lowercase character 4-grams."""
    return f"regexp_extract_all(lower({text_expr}), '(?=(....))', 1)"


# Features that identify a value's alphabet, such as hexadecimal or Base64.
ALPHABET_FEATURES = {
    "digit_share": _match_ratio_sql("[0-9]"),
    "capital_share": _match_ratio_sql("[A-Z]"),
    "letter_digit_transitions": _match_ratio_sql("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
    "case_transitions": _match_ratio_sql("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
}
_VALUE_FEATURES = {
    "length": "length(value)",
    **ALPHABET_FEATURES,
    "kind_transitions": _match_ratio_sql(
        "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"
    ),
    "symbol_transitions": _match_ratio_sql("[A-Za-z0-9](?=[^A-Za-z0-9])"),
    "repeat_transitions": _match_ratio_sql(r"(.)(?=\1)"),
    "is_number": "NOT value RLIKE '[^0-9]'",
    "is_assigned": r"before RLIKE r'[:=]>?\s*\W?$'",
}
_TERM_EXTRACTORS = {
    "fragment": _char_ngrams_sql("value"),
    "path": _words_sql("path"),
    "name": f"slice(reverse({_words_sql('before')}), 1, 1)",
    "nearby": _words_sql("concat(before, ' ', after)"),
}
_TERM_WEIGHT_FEATURES = {
    "dictionary_coverage": "coalesce(avg(if(kind = 'fragment', coalesce(weight, 0), NULL)), 0)",
    "name_weight": "coalesce(max(if(kind = 'name', weight, NULL)), 0)",
    "path_against": "least(min(if(kind = 'path', weight, NULL)), 0)",
    "path_for": "greatest(max(if(kind = 'path', weight, NULL)), 0)",
    "nearby_against": "least(min(if(kind = 'nearby', weight, NULL)), 0)",
    "nearby_for": "greatest(max(if(kind = 'nearby', weight, NULL)), 0)",
}
FEATURE_NAMES = (*_VALUE_FEATURES, *_TERM_WEIGHT_FEATURES)


def build_ngram_dictionary(docs: DataFrame, min_share: float = 1e-5) -> DataFrame:
    """Return each letter 4-gram (`fragment`) with a relative frequency of at least `min_share`.

    Words are runs of 4 to 15 ASCII letters in `text`. Use `min_share=0` for a word list.
    """
    tokens = F.regexp_extract_all("text", F.lit("[A-Za-z]{4,}"), 0)
    words = docs.select(F.explode(tokens).alias("word")).filter(
        F.octet_length("word") <= 15
    )
    counts = settle(
        words.groupBy(F.lower("word").alias("word"))
        .count()
        .selectExpr(f"explode({_char_ngrams_sql('word')}) AS fragment", "count")
        .groupBy("fragment")
        .agg(F.sum("count").alias("n"))
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= min_share * total).select("fragment")


def fit_term_weights(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return term hashes (`clue`) and their `weight`.

    Dictionary n-grams have weight 1, and significant words are weighted by their effect size. The
    result is bounded by the 26 ** 4 possible n-grams plus the words in the labelled `findings`.
    """
    base_rate = findings.agg(F.avg(F.col("is_secret").cast("double"))).first()[0] or 0.0
    words = F.explode(
        F.array_distinct(_extract_terms("path", "name", "nearby")["clue"])
    ).alias("clue")
    effect_size = (F.avg(F.col("is_secret").cast("double")) - base_rate).alias("weight")
    std_error = F.sqrt(base_rate * (1 - base_rate) / F.count("*")).alias("error")
    significant_words = (
        _fill_null_context(findings)
        .select(words, "is_secret")
        .groupBy("clue")
        .agg(effect_size, std_error)
        .filter(f"abs(weight) >= greatest({_MIN_EFFECT_SIZE}, {_MIN_Z_SCORE} * error)")
    )
    ngrams = (
        dictionary.filter("fragment RLIKE '^[a-z]{4}$'").select("fragment").distinct()
    )
    return significant_words.drop("error").union(
        ngrams.selectExpr("xxhash64('fragment', fragment)", "1D")
    )


def extract_features(
    findings: DataFrame, key_cols: list[str], term_weights: DataFrame
) -> DataFrame:
    """Return each finding's `key_cols` and its `features` array, in `FEATURE_NAMES` order."""
    value_features = F.array(
        *(F.expr(sql).cast("double") for sql in _VALUE_FEATURES.values())
    )
    term_features = F.array(*map(F.expr, _TERM_WEIGHT_FEATURES.values()))
    return (
        _fill_null_context(findings.withColumn("finding", F.struct(*key_cols)))
        .select(
            "finding",
            value_features.alias("measures"),
            _extract_terms(*_TERM_EXTRACTORS).alias("clues"),
        )
        .select("finding", "measures", F.inline_outer("clues"))
        .join(F.broadcast(term_weights), "clue", "left")
        .groupBy("finding", "measures")
        .agg(F.concat("measures", term_features).alias("features"))
        .select("finding.*", "features")
    )


def _fill_null_context(findings: DataFrame) -> DataFrame:
    return findings.fillna("", ["path", "before", "after"])


def _extract_terms(*kinds: str) -> Column:
    array_exprs = (
        f"transform({_TERM_EXTRACTORS[kind]}, x -> struct('{kind}' AS kind, xxhash64('{kind}', x) AS clue))"
        for kind in kinds
    )
    return F.expr(f"concat({', '.join(array_exprs)})")
