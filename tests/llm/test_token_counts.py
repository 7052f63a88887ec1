"""Token counts against the library's own counts of whole texts."""

import os
import random

import pytest

from tidecast.llm import token_counts


def _library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return open(path, encoding="utf-8").read(), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cuts_never_change_the_count(name, monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_CHARS", 20)
    definition, library = _library(name)
    counter = token_counts.TokenCounter(definition)
    assert counter.drops_space == name.startswith("word")
    rng = random.Random(3)
    parts = ["a", "Bc", "the", "'s", "'", "7", "42", " ", "  ", "\n", "\t", "\r\n", ".", "_", "é", "é", "́", "Σ", "ς",
             "漢字", "。", "か", "゙", "😀", "\x1c", "\x85", " ", "<|endoftext|>", "<|end", "oftext|>", "İ", "/", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000)]
    assert counter.batch(texts) == [len(library.encode(t, add_special_tokens=False)) for t in texts]


def test_long_texts_are_cut_at_safe_places():
    text = "alpha beta9gamma\ndelta。漢字 " * 50
    parts = list(token_counts.segments(text, 30))
    assert "".join(parts) == text and len(parts) > 20 and max(map(len, parts)) < 60
    assert list(token_counts.segments("x" * 100, 30)) == ["x" * 100] and list(token_counts.segments("", 5)) == [""]


def test_every_row_is_counted(spark):
    definition, library = _library("word_bpe_49k.json")
    texts = [None, "", " \n", "One two, THREE.", "One two, THREE.", "word " * 400_000, "x" * 50_000, "<|startoftext|>a"]
    rows = spark.createDataFrame([(k // 2, t, "mine", 5) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lengths string, n_tokens int")
    found = token_counts.with_token_counts(rows, definition)
    assert found.columns == ["doc_id", "text", "lengths", "n_tokens"]
    assert sorted((r["text"] or "", r["n_tokens"]) for r in found.collect()) == sorted(
        (t or "", len(library.encode(t or "", add_special_tokens=False))) for t in texts)
    assert token_counts.with_token_counts(rows.limit(0), definition).count() == 0
