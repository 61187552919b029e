"""Parse raw chat transcripts into role-labelled turns and render them in a standard format.

Transcripts mark speakers in many ways ("User:", "### Response", "[bot]") or not at all, and a turn
may quote a line that looks like a marker, so lines cannot be classified independently. A hidden
Markov model has two states per role: one for the first line of a turn and one for continuation
lines. Each line emits a few features, and Viterbi decoding finds the most likely state sequence.

Features are hashed into a fixed-size table, so even rare speaker names contribute. Feature
extraction, training counts, turn assembly and rendering use built-in Spark functions; only Viterbi
decoding runs in Python.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.llm.batches import sizes_to_offsets, broadcast_model
from keelbook.llm.model_files import read_model, write_model
from keelbook.llm.steps import settle

DEFAULT_ROLE = "user"

_ROLE_NAME_PATTERN = r"\p{L}[\p{L}\p{N}_-]{0,31}"
# Matches a speaker name as a heading, in bold, in brackets, in a tag, or followed by a colon.
TURN_MARKER_PATTERN = (
    rf"\A(?:(?:#{{1,4}} |\*\*|\[|<\|?){_ROLE_NAME_PATTERN}(?::\*\*|\*\*:?|\]:?|\|?>|:|(?=\n|\z))"
    rf"|{_ROLE_NAME_PATTERN}:)(?: |\n|\z)"
)
# Features of `line`, at index `n` of `lines`: speaker name; how its marker compares with that of
# the `opening` line, and whether it follows a blank line; final punctuation; and length bucket.
_LINE_FEATURES = (
    f"lower(regexp_extract(markers[n], r'{_ROLE_NAME_PATTERN}', 0))",
    """concat(
        CASE WHEN trim(line) = '' THEN 'blank' WHEN markers[opening] = '' THEN 'no markers'
             WHEN markers[n] = '' THEN 'unmarked'
             WHEN markers[n] = markers[opening] AND n > opening THEN 'first speaker again'
             WHEN styles[n] = styles[opening] THEN 'usual style' ELSE 'other style' END,
        if(trim(get(lines, n - 1)) != '', '', ' after a gap'))""",
    r"regexp_extract(right(rtrim(line), 1), r'[.?!:]', 0)",
    "string(int(log2(length(line) + 1)))",
)
_MODEL_KIND = "transcript model"
_SYMBOLS_PER_FEATURE = 1 << 16
_SMOOTHING = 0.1
_EMISSION_SMOOTHING = 0.01
_SPANS_TYPE = pa.list_(
    pa.struct({"role": pa.string(), "first": pa.int32(), "n_lines": pa.int32()})
)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State `2 * n` starts a turn of role `n`; `2 * n + 1` continues it.

    Attributes:
        symbols: Hashed feature values seen in training. A symbol modulo the number of features
            gives its feature index.
        transitions: State-to-state matrix. The last row is the initial state distribution.
        emissions: Symbol-by-state matrix. The last row is all zeros and is used for unseen symbols.
    """

    roles: list[str]
    symbols: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def turns(self, symbols: np.ndarray) -> list[tuple[str, int, int]]:
        """Viterbi-decode one row of symbols per line into (role, first line, line count) turns."""
        if not len(symbols):
            return []
        emission_scores = sum(self.emissions[column] for column in symbols.T)
        backpointers = np.zeros(
            emission_scores.shape, np.min_scalar_type(emission_scores.shape[1])
        )
        best_scores = self.transitions[-1] + emission_scores[0]
        for line in range(1, len(emission_scores)):
            path_scores = best_scores[:, None] + self.transitions[:-1]
            backpointers[line] = path_scores.argmax(axis=0)
            best_scores = path_scores.max(axis=0) + emission_scores[line]
        state = best_scores.argmax()
        end = len(emission_scores)
        turns = []
        for line in reversed(range(len(emission_scores))):
            if state % 2 == 0:
                turns.append((self.roles[state // 2], line, end - line))
                end = line
            state = backpointers[line, state]
        return turns[::-1]


def fit_transcript_model(
    labelled: DataFrame, *, max_roles: int = 32
) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions over all labelled lines.

    `labelled` has `text` and `labels`: one struct per line with its `role` and whether it `opens` a
    turn. Null texts and incompletely labelled lines are ignored; duplicate rows are all counted.
    With no training data, the model parses each transcript as one `DEFAULT_ROLE` turn. Decoding
    cost per line is quadratic in the number of roles, so exceeding `max_roles` raises `ValueError`.
    """
    lines = (
        _with_symbols(labelled.select("labels", "text"))
        .selectExpr(
            "inline(transform(symbols, (emitted, n) ->"
            " struct(get(labels, n - 1) AS before, get(labels, n) AS state, emitted AS emitted)))"
        )
        .filter("state.role IS NOT NULL AND state.opens IS NOT NULL")
    )
    observations = lines.select("before", "state", F.explode("emitted").alias("symbol"))
    counts = settle(observations.groupBy(*observations.columns).count())
    distinct_roles = counts.select("state.role").distinct().limit(max_roles + 1)
    roles = sorted(row["role"] for row in distinct_roles.collect())
    if len(roles) > max_roles:
        raise ValueError(f"the labels name more than {max_roles} roles")
    if not roles:
        single_turn_transitions = np.array([[-np.inf, 0], [-np.inf, 0], [0, -np.inf]])
        return TranscriptModel(
            [DEFAULT_ROLE],
            np.zeros(0, np.int32),
            single_turn_transitions,
            np.zeros((1, 2)),
        )

    states = [(role, starts_turn) for role in roles for starts_turn in (True, False)]
    state_to_index = {state: index for index, state in enumerate(states)}
    symbols, emissions = _estimate_emissions(counts, roles)
    return TranscriptModel(
        roles, symbols, _estimate_transitions(counts, state_to_index), emissions
    )


def save_transcript_model(
    spark: SparkSession, model: TranscriptModel, path: str
) -> None:
    """Write the model to a new file so that later jobs can parse without the labelled data."""
    arrays = {
        name: getattr(model, name) for name in ("symbols", "transitions", "emissions")
    }
    write_model(spark, path, _MODEL_KIND, {"roles": model.roles}, **arrays)


def load_transcript_model(spark: SparkSession, path: str) -> TranscriptModel:
    """Load the model saved at `path`."""
    return TranscriptModel(**read_model(spark, path, _MODEL_KIND))


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add a `turns` column with the `role` and `content` of each turn in `text`.

    The speaker marker and leading and trailing newlines are stripped from the content. Null or
    blank texts have no turns. Ties between roles are broken by name. Each transcript is decoded in
    full regardless of length, and no shuffle is needed. An existing `turns` column is replaced.
    """
    get_model = broadcast_model(transcripts.sparkSession, model)

    @F.arrow_udf("array<struct<role:string,first:int,n_lines:int>>")
    def viterbi(symbols: pa.Array) -> pa.Array:
        vocabulary = pa.array(get_model().symbols)
        symbol_ids = pc.index_in(symbols.flatten().flatten(), vocabulary).fill_null(
            len(vocabulary)
        )
        lines = symbol_ids.to_numpy().reshape(-1, len(_LINE_FEATURES))
        offsets = sizes_to_offsets(symbols.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [get_model().turns(lines[a:b]) for a, b in pairwise(offsets)], _SPANS_TYPE
        )

    def span_to_turn(span: Column) -> Column:
        raw_text = F.array_join(
            F.slice("lines", span["first"] + 1, span["n_lines"]), "\n"
        )
        content = F.btrim(
            F.regexp_replace(raw_text, TURN_MARKER_PATTERN, ""), F.lit("\n")
        )
        return F.struct(span["role"].alias("role"), content.alias("content"))

    featurized = _with_symbols(transcripts.select(F.struct("*").alias("row"), "text"))
    # Mark as nondeterministic so Spark doesn't inline all upstream expressions in a `turns` filter.
    spans = viterbi.asNondeterministic()("symbols")
    decoded = featurized.select("row", "lines", spans.alias("spans"))
    row = F.col("row").withField("turns", F.transform("spans", span_to_turn))
    return decoded.select(row.alias("row")).select("row.*")


def render_chat(turns: Column | str) -> Column:
    """Render turns as ChatML. Returns an empty string for no turns and null for null input.

    Special tokens in the content are escaped with a space to prevent injection of fake turns.
    """

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(turn["content"], r"<\|(?=im_(start|end)\|>)", "< |")
        parts = (
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit("<|im_end|>\n"),
        )
        return F.concat_ws("", *parts)

    return F.array_join(F.transform(turns, render_turn), "")


def _with_symbols(df: DataFrame) -> DataFrame:
    """Split `text` into `lines` and add each line's `symbols`, one per feature."""
    symbols_sql = ", ".join(
        f"pmod(hash({sql}), {_SYMBOLS_PER_FEATURE}) * {len(_LINE_FEATURES)} + {index}"
        for index, sql in enumerate(_LINE_FEATURES)
    )
    is_nonblank_sql = "transform(lines, line -> trim(line) != '')"
    return (
        df.selectExpr(
            "*", r"if(text RLIKE r'\S', split(text, r'\r?\n'), array()) AS lines"
        )
        .selectExpr(
            "*",
            f"transform(lines, l -> regexp_extract(l, r'{TURN_MARKER_PATTERN}', 0)) AS markers",
        )
        .selectExpr(
            "*",
            f"transform(markers, m -> regexp_replace(m, r'{_ROLE_NAME_PATTERN}| ', '')) AS styles",
        )
        .selectExpr("*", f"int(array_position({is_nonblank_sql}, true)) - 1 AS opening")
        .selectExpr(
            "*", f"transform(lines, (line, n) -> array({symbols_sql})) AS symbols"
        )
    )


def _estimate_transitions(
    counts: DataFrame, state_to_index: dict[tuple[str, bool], int]
) -> np.ndarray:
    """Estimate transition log probabilities.

    A turn can start after any line, but a continuation must follow a line with the same role.
    """
    from_state, to_state = np.indices((len(state_to_index) + 1, len(state_to_index)))
    is_allowed = (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
    smoothed_counts = np.full(is_allowed.shape, _SMOOTHING)
    line_counts = counts.filter(f"symbol % {len(_LINE_FEATURES)} = 0")
    for prev_label, label, n in (
        line_counts.groupBy("before", "state").sum("count").collect()
    ):
        from_index = state_to_index.get(
            prev_label and (prev_label["role"], prev_label["opens"]), -1
        )
        smoothed_counts[from_index, state_to_index[label["role"], label["opens"]]] += n
    probs = smoothed_counts / (smoothed_counts * is_allowed).sum(axis=1, keepdims=True)
    return np.where(is_allowed, np.log(probs), -np.inf)


def _estimate_emissions(
    counts: DataFrame, roles: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed symbols and their log probabilities, normalised per feature and state.

    Continuation lines are pooled across roles. They carry little information about the speaker and
    are numerous enough that they would otherwise outweigh the marker.
    """
    state = 2 * F.array_position(F.lit(roles), F.col("state.role")) - F.expr(
        "1 + int(state.opens)"
    )
    table = (
        counts.groupBy("symbol", state.alias("state"))
        .agg(F.sum("count").alias("n"))
        .toArrow()
    )
    symbols, symbol_ids = np.unique(table["symbol"].to_numpy(), return_inverse=True)
    emissions = np.full((len(symbols), 2 * len(roles)), _EMISSION_SMOOTHING)
    emissions[symbol_ids, table["state"].to_numpy()] += table["n"].to_numpy()
    emissions[:, 1::2] = emissions[:, 1::2].sum(axis=1, keepdims=True)
    features = symbols % len(_LINE_FEATURES)
    for feature in range(len(_LINE_FEATURES)):
        emissions[features == feature] /= emissions[features == feature].sum(axis=0)
    return symbols, np.vstack([np.log(emissions), np.zeros(2 * len(roles))])
