"""Quality rules as weak supervision: rules vote or abstain, and a posterior decides.

Every rule looks at one trait of a text and votes good or bad, or abstains where the trait says
nothing.  A two-class label model, fitted by expectation-maximisation without any labels,
estimates for each rule how often it votes bad on good and on poor texts.  A document's verdict
is the posterior probability that it is good, so one unreliable rule cannot reject a text alone.

The fit needs only how many documents show each combination of votes.  There are at most
``3 ** len(RULES)`` combinations, whatever the number of documents, and these counts are all the
Spark driver sees.  Everything else is built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimetrics.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    """How often any of the characters occurs."""
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return F.char_length(text) - F.char_length(rest)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice in the text."""

    def window_keys(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        return _let(placed, lambda s: _let(repeated_starts(s), covered_words))

    def repeated_starts(s: Column) -> Column:
        def start(x: Column, j: Column) -> Column:
            same = (F.get(s, j + 1)["k"] == x["k"]) | ((j > 0) & (F.get(s, F.greatest(j - 1, F.lit(0)))["k"] == x["k"]))
            return F.when(same, x["i"])

        return F.sort_array(F.array_compact(F.transform(s, start)))

    def covered_words(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, j: F.least(F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(hashes, lambda h: _let(window_keys(h), count))).otherwise(0)


def text_traits(text: Column) -> Column:
    """The counts the rules look at, as one struct of longs.  A null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    by_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), _repeat_words(w).alias("repeats")
        ),
    )
    by_lines = _let(
        lines,
        lambda x: F.struct(
            F.size(x).alias("n"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("copies"),
            F.size(F.filter(x, lambda line: (line == F.upper(line)) & (line != F.lower(line)))).alias("capital"),
        ),
    )

    def traits(parts: Column) -> Column:
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in {
                    "n_words": parts["w"]["n"],
                    "word_chars": parts["w"]["chars"],
                    "n_symbols": _count(text, SYMBOLS),
                    "n_dup_lines": parts["l"]["copies"],
                    "n_repeat_words": parts["w"]["repeats"],
                    "n_lines": parts["l"]["n"],
                    "n_capital_lines": parts["l"]["capital"],
                    "n_symbol_runs": F.size(F.split(text, f"[{SYMBOLS}]+")) - 1,
                }.items()
            ]
        )

    return _let(F.struct(by_words.alias("w"), by_lines.alias("l")), traits)


def _vote(value: Column, good_below: float, bad_above: float) -> Column:
    return F.when(value > bad_above, -1).when(value <= good_below, 1).otherwise(0)


def votes(traits: Column) -> Column:
    """One vote per rule, in the order of ``RULES``: 1 good, -1 bad, 0 abstains."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(traits[part], traits[whole]), F.lit(0.0))

    length = share("word_chars", "n_words")
    return F.array(
        _vote(share("n_symbols", "n_words"), 0.02, 0.1),
        _vote(share("n_symbol_runs", "n_words"), 0.02, 0.1),
        _vote(share("n_capital_lines", "n_lines"), 0.1, 0.3),
        _vote(share("n_repeat_words", "n_words"), 0.1, 0.3),
        _vote(share("n_repeat_words", "n_words"), 0.3, 0.6),
        _vote(share("n_dup_lines", "n_lines"), 0.2, 0.5),
        F.when((length < 2) | (length > 15), -1).when(length.between(3, 12), 1).otherwise(0),
        F.when(traits["n_words"] < 10, -1).when(traits["n_words"] >= 50, 1).otherwise(0),
    )


RULES = ("symbols", "marked words", "capitals", "repeated passages", "mostly repeats", "repeated lines", "word length", "text length")


def fit_label_model(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict:
    """Estimate by expectation-maximisation how the rules vote on good and on poor texts.

    ``patterns`` maps each combination of votes to its number of documents.  Returns ``prior``, the
    log-odds that a text is good, and ``weights``: per rule, what a good and a bad vote add to them.
    The start takes texts with a bad vote for poor, which settles which class is which.
    """
    n_rules = len(next(iter(patterns), RULES))
    good = {p: 0.1 if -1 in p else 0.95 for p in patterns}
    prior, weights = math.log(9), [(0.0, 0.0)] * n_rules
    for _ in range(rounds):
        n_good = sum(n * good[p] for p, n in patterns.items())
        n_poor = sum(n * (1 - good[p]) for p, n in patterns.items())
        prior = math.log((n_good + 9) / (n_poor + 1))
        weights = []
        for rule in range(n_rules):
            bad_if_good = (1 + sum(n * good[p] for p, n in patterns.items() if p[rule] < 0)) / (
                100 + sum(n * good[p] for p, n in patterns.items() if p[rule])
            )
            bad_if_poor = (30 + sum(n * (1 - good[p]) for p, n in patterns.items() if p[rule] < 0)) / (
                100 + sum(n * (1 - good[p]) for p, n in patterns.items() if p[rule])
            )
            # A bad vote never speaks for a text, nor a good vote against it.
            bad_if_poor = min(max(bad_if_poor, bad_if_good), 0.999)
            weights.append((math.log((1 - bad_if_good) / (1 - bad_if_poor)), math.log(bad_if_good / bad_if_poor)))
        good = {p: 1 / (1 + math.exp(-_log_odds(p, prior, weights))) for p in patterns}
    return {"prior": prior, "weights": weights}


def _log_odds(pattern: tuple[int, ...], prior: float, weights: list[tuple[float, float]]) -> float:
    return prior + sum(w[0] if vote > 0 else w[1] if vote < 0 else 0.0 for vote, w in zip(pattern, weights, strict=True))


def count_patterns(voted: DataFrame, column: str) -> dict[tuple[int, ...], int]:
    """The number of documents per combination of votes: at most ``3 ** len(RULES)`` entries."""
    return {tuple(row[0]): row[1] for row in voted.groupBy(column).count().collect()}


def good_probability(voted: Column, model: dict) -> Column:
    """The posterior probability that a text with these votes is good."""
    odds = F.lit(model["prior"])
    for rule, (good, bad) in enumerate(model["weights"]):
        vote = F.get(voted, F.lit(rule))
        odds = odds + F.when(vote > 0, good).when(vote < 0, bad).otherwise(0.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def rate_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The given columns plus ``traits``, ``votes`` and ``good``, the probability that the text is good.

    Pass only the columns the result needs: the rated rows are written once before the fit.
    Null and empty texts are rated as texts without words.  An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("traits", "votes", "good")]
    rated = staged(
        docs.select(*kept, text_traits(F.col(text_col)).alias("traits")).withColumn("votes", votes(F.col("traits"))),
        "quality-votes",
    )
    return rated.withColumn("good", good_probability(F.col("votes"), fit_label_model(count_patterns(rated, "votes"))))


def drop_poor(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents whose text is good with at least the given probability; columns as given."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"))  # the text is read from in here, so it is written only once
    return rate_quality(whole, f"doc.{text_col}").where(F.col("good") >= threshold).select("doc.*")
