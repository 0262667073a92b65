import random
import re

from pyspark.sql import functions as F

from equimetrics.llm import quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {p for i, w in enumerate(windows) if windows.count(w) > 1 for p in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_traits_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e f a b c d e", "x " * 40, "\nsame\nsame\n \n \n*|é& <b>"]
    texts += [" ".join(rng.choice("abc") + rng.choice(["", "\n", "#"]) for _ in range(rng.randint(5, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    traits = docs.select("doc_id", quality.text_traits(F.col("text")).alias("t")).select("doc_id", "t.*").collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in traits}
    assert got == {i: brute_force(text) for i, text in enumerate(texts)}


def test_label_model_trusts_rules_that_agree():
    # Rules 0 and 1 agree on poor texts; rule 2 votes bad at random.
    patterns = {(1, 1, 1): 700, (1, 1, -1): 100, (-1, -1, 1): 90, (-1, -1, -1): 12}
    model = quality.fit_label_model(patterns)
    odds = {p: quality._log_odds(p, model["prior"], model["weights"]) for p in patterns}
    assert odds[1, 1, -1] > 0 > odds[-1, -1, 1]


def test_agrees_with_held_out_labels(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    rated = quality.rate_quality(docs.select("doc_id", "text")).join(labels, "doc_id").collect()
    clean = [r.good >= 0.5 for r in rated if r.quality == 1]
    poor = [r.good < 0.5 for r in rated if r.quality == 0]
    assert sum(clean) >= 0.99 * len(clean)
    assert sum(poor) >= 0.8 * len(poor)


def test_columns_stay_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, "The cat sat on the mat and looked at the dog for a while.", "x", 2)], "doc_id long, text string, votes string, good int")
    assert quality.drop_poor(docs).collect() == docs.collect()
    assert quality.drop_poor(docs.limit(0)).count() == 0


def test_texts_are_written_once_before_the_fit(spark, monkeypatch):
    written = []
    monkeypatch.setattr(quality, "staged", lambda df, name: written.append(df.columns) or df)
    docs = spark.createDataFrame([(1, "The cat sat on the mat and looked at the dog for a while.")], "doc_id long, text string")
    assert quality.drop_poor(docs).columns == ["doc_id", "text"]
    assert written == [["doc", "traits", "votes"]]
