"""The corpus jobs return what plain Python finds in the same documents."""

import hashlib
import os
import re
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from equimetrics.llm import jobs
from tests.conftest import sf_dir

SPACE = r"[\x20\x09-\x0D]"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(request):
    folder = sf_dir(request.param)
    return folder, pq.read_table(os.path.join(folder, "documents.parquet")).to_pylist()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(rows, docs, expected, columns):
    """``expected`` maps a document to the tuple of ``columns`` that the job should return for it."""
    want = Counter((d["doc_id"], *expected(d)) for d in docs)
    assert Counter(tuple(r[c] for c in ("doc_id", *columns)) for r in rows) == want


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def written(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_secrets(spark, corpus):
    folder, docs = corpus
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = {"assign": assign, "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    long_enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}

    def expected(doc):
        spans = [(k, *m.span()) for k, pattern in kinds.items() for m in pattern.finditer(doc["text"] or "") if long_enough[k](m)]
        spans.sort(key=lambda s: s[1])
        return *(sum(s[0] == k for s in spans) for k in kinds), sha(written(spans))

    rows = jobs.document_secrets(spark, folder).collect()
    check(rows, docs, expected, ["n_assign", "n_access", "n_hex", "base_sha256"])
    assert all(sha(written(s for s in (x.split(":") for x in r.spans.split(",") if x) if s[0] in kinds)) == r.base_sha256 for r in rows)


def passes_luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def test_personal_data(spark, corpus):
    folder, docs = corpus
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= sum(c.isdigit() for c in s) <= 15),
    }

    def expected(doc):
        spans = [(k, *m.span()) for k, (pattern, valid) in kinds.items() for m in re.finditer(pattern, doc["text"] or "") if valid(m[0])]
        return *(sum(s[0] == k for s in spans) for k in kinds), sha(written(spans))

    check(jobs.document_personal_data(spark, folder).collect(), docs, expected, [*(f"n_{k}" for k in kinds), "base_sha256"])


def test_token_counts(spark, corpus):
    folder, docs = corpus
    tokenizer = library("byte_bpe_50k.json")

    def expected(doc):
        text = doc["text"] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        return len(text.encode()), n, n > 1024

    check(jobs.document_token_counts(spark, folder).collect(), docs, expected, ["n_bytes", "n_tokens", "over_limit"])


def test_encodings(spark, corpus):
    folder, docs = corpus
    tokenizer = library("word_bpe_49k.json")

    def expected(doc):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        return len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), sha(tokenizer.decode(ids, skip_special_tokens=False))

    check(jobs.document_encodings(spark, folder).collect(), docs, expected, ["n_tokens", "ids_sha256", "decoded_sha256"])


def test_copies(spark, corpus):
    folder, docs = corpus
    groups = defaultdict(list)
    for d in docs:
        groups[re.sub(SPACE, "", d["text"] or "")].append((-len(d["text"] or ""), d["doc_id"]))

    def expected(doc):
        text = re.sub(SPACE, "", doc["text"] or "")
        keep = min(groups[text])[1]
        return keep, len(groups[text]), keep == doc["doc_id"], sha(text)

    check(jobs.document_copies(spark, folder).collect(), docs, expected, ["keep_id", "group_size", "kept", "text_sha256"])


def test_quality(spark, corpus):
    folder, docs = corpus

    def expected(doc):
        text = doc["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    rows = jobs.document_quality(spark, folder).collect()
    check(rows, docs, expected, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])
    assert not any(r.kept and r.base_failed for r in rows)
    assert any(r.kept for r in rows)


def test_near_copies(spark, corpus):
    folder, docs = corpus
    sets = {}
    for d in docs:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in d["text"] or ""))
        sets[d["doc_id"]] = {hash(tuple(words[i : i + 3])) for i in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    in_order = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for n, a in enumerate(in_order):
        for b in in_order[n + 1 :]:
            if 85 * len(sets[b]) > 100 * len(sets[a]):
                break
            if component[a] != component[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((component[a], component[b]))
                    component = {i: low if c == high else c for i, c in component.items()}

    def expected(doc):
        i = doc["doc_id"]
        return len(sets[i]), component[i], component[i] == i

    check(jobs.document_near_copies(spark, folder).collect(), docs, expected, ["n_shingles", "component_id", "kept"])


def test_mix(spark, corpus):
    folder, docs = corpus
    sizes = defaultdict(int)
    for d in docs:
        sizes[d["source"]] += len(WORD.findall(d["text"] or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, left, rest = {}, set(order), float(sum(sizes.values()))
    while True:
        total = sum(weights[s] for s in left)
        full = {s for s in left if rest * weights[s] / total > 3 * sizes[s]}
        targets |= {s: 3.0 * sizes[s] for s in full}
        if not full:
            targets |= {s: rest * weights[s] / total for s in left}
            break
        left, rest = left - full, rest - sum(targets[s] for s in full)

    rows = jobs.document_mix(spark, folder).collect()
    check(rows, docs, lambda d: (len(WORD.findall(d["text"] or "")), sizes[d["source"]]), ["size", "source_size"])
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 64 for s in targets)
    assert sorted(map(tuple, jobs.document_mix(spark, folder).collect())) == sorted(map(tuple, rows))
