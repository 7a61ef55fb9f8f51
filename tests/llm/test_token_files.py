"""Token files read back what the tokenizer gives, in order and document by document."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditlens.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


def test_words_encode_as_in_the_whole_text(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "PIECE_CHARS", 9)
    monkeypatch.setattr(token_files, "REMEMBERED_CHARS", 500)
    whole, words = Tokenizer.from_file(vocabulary), token_files.Encoder(vocabulary)
    rng = random.Random(1)
    texts = ["", "  ", "it's 's don't  'll, so\n\n said", "!\x1c? \x1d", "a <|endoftext|>b <|endoftext|>.", "中 文 x\x85y\xa0z"]
    texts += ["".join(rng.choices("abÉ1 \n\t'.,s\x1c　é<", k=rng.randint(1, 40))) for _ in range(2000)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_words_of_several_texts_are_learnt_together(vocabulary, monkeypatch):
    encoder, whole = token_files.Encoder(vocabulary), Tokenizer.from_file(vocabulary)
    calls = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (calls.append(len(words)), learn(words)))
    texts = ["one two, three", None, "two three\u2003 four", "", "four, one two"] * 50
    found = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode_all(texts)]
    assert found == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(calls) == 1


def test_round_trip(documents, spark, vocabulary, tmp_path):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices("alpha Beta gamma, delta. épsilon 42".split(), k=rng.randint(1, 80))) for i in range(300)}
    texts |= {-3: None, 400: "", 401: "long " * 20_000}
    rows = list(texts.items()) + [(7, texts[7])] * 3 + [(None, "no id")]
    rng.shuffle(rows)
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(documents(rows).repartition(3), path, vocabulary, end_id=9, file_bytes=4000)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.key for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    whole, start = Tokenizer.from_file(vocabulary), 0
    for r in found:
        text = "no id" if r.key is None else texts[r.key]
        ids = whole.encode(text or "").ids + [9]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    files = spark.read.parquet(f"{path}/manifest").collect()
    assert len(files) > 1 and sum(f.documents for f in files) == len(rows)

    one = token_files.TokenFile(path, files[0].file)
    place = one.index["key"].to_pylist().index(found[-1].key) if found[-1].key in one.index["key"].to_pylist() else 0
    assert one.document(place).tolist() == next(np.frombuffer(r.ids, "<u4").tolist() for r in found if r.key == one.index["key"][place].as_py())
    one.close()
    # Bytes changed on purpose: another dictionary under the same name is noticed.
    stored = next(p for p in (tmp_path / "tokens").iterdir() if p.name.startswith("dictionary-"))
    stored.write_bytes(b"changed" * 9)
    with pytest.raises(ValueError, match="dictionary"):
        token_files.TokenFile(path, files[0].file)


def test_empty_table(documents, spark, vocabulary, tmp_path):
    token_files.write_token_files(documents([]), f"{tmp_path}/none", vocabulary)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").collect() == []
