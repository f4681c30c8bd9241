"""Language model, pieces and token totals against plain Python versions, round trips and replays."""

from __future__ import annotations

import base64
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from perkfit.llm import kneser_ney, pieces, token_counts
from tests.llm.texts import SPACED, as_table, lower_ascii, odd_documents

END = "</s>"


def sequence(text):
    return [*SPACED.findall(lower_ascii(text)), END]


class PlainModel:
    """The word-pair model from dictionaries."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            words = sequence(text)
            self.words.update(words)
            self.pairs.update(zip([END, *words], words))
        self.preceding = Counter(w for _, w in self.pairs)
        counts = lambda table: np.array([sum(n == k for n in table.values()) for k in (1, 2, 3, 4)])
        self.pair_cut, self.word_cut = kneser_ney._discounts(counts(self.pairs)), kneser_ney._discounts(counts(self.preceding))
        self.new = sum(self.word_cut[min(n, 3)] for n in self.preceding.values()) / len(self.pairs)
        self.backoff = defaultdict(float)
        for (first, _), n in self.pairs.items():
            self.backoff[first] += self.pair_cut[min(n, 3)] / self.words[first]

    def chance(self, first, word):
        n = self.preceding[word]
        alone = (n - self.word_cut[min(n, 3)]) / len(self.pairs) + self.new / (len(self.words) + 1)
        if first not in self.words:
            return alone
        n = self.pairs[first, word]
        return (n - self.pair_cut[min(n, 3)]) / self.words[first] + self.backoff[first] * alone


def test_language_model(spark):
    texts = odd_documents(seed=5)
    train = {d: t for d, t in texts.items() if d % 5}
    plain = PlainModel(train.values())
    for first in ("the", END, "never seen"):
        assert sum(plain.chance(first, w) for w in [*plain.words, "new"]) == pytest.approx(1)
    model = kneser_ney.train(as_table(spark, train))
    assert model.tokens == sum(plain.words.values())
    for row in kneser_ney.score(as_table(spark, texts), model).collect():
        words = sequence(texts[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in plain.words for w in words))
        assert row.score == pytest.approx(sum(math.log10(plain.chance(*p)) for p in zip([END, *words], words)))


def test_language_model_of_nothing(spark):
    docs = as_table(spark, {1: "a b", 2: None})
    assert {r.score for r in kneser_ney.score(docs, kneser_ney.train(docs.limit(0))).collect()} == {0.0}


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel()


def test_pieces_without_dropout_are_the_librarys(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = odd_documents(seed=6) | {900: "漢字" * 60, 901: "  two  spaces\n\n"}
    for row in pieces.encode_documents(as_table(spark, texts), model, dropout=0).collect():
        if row.text is None:
            assert row.pieces is None
        elif pieces.SPACE_MARK not in row.text:  # the library reads the mark as a space
            assert row.pieces == library.encode(row.text)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_pieces_with_dropout_spell_the_text(spark, model, monkeypatch, dropout):
    docs = as_table(spark, odd_documents(seed=7))
    decoded = pieces.decode_documents(pieces.encode_documents(docs, model, dropout=dropout), model).collect()
    assert all(r.text == r.decoded and r.lossless for r in decoded)
    usual = {r.doc_id: r.pieces for r in pieces.encode_documents(docs, model, dropout=0).collect()}
    assert any(r.pieces != usual[r.doc_id] for r in decoded)


def test_long_and_short_words_are_cut_by_the_same_rules(model, monkeypatch):
    text = "internationalisation the hundred élan 漢字 aaaaaaaa".encode()
    data, offsets, keys = np.frombuffer(text, np.uint8), np.array([0, len(text)]), np.array([3], np.int64)
    for dropout in (0.0, 0.3):
        monkeypatch.setattr(pieces, "LONG_WORD", 64)
        together = model.encode(data, offsets, keys, 1, dropout)[0].tolist()
        monkeypatch.setattr(pieces, "LONG_WORD", 0)
        assert model.encode(data, offsets, keys, 1, dropout)[0].tolist() == together


def test_token_totals_follow_changes_once(spark, scratch):
    kind = "before struct<source:string,lang:string,text:string>, after struct<source:string,lang:string,text:string>"
    count = lambda text: len(token_counts.load_tokenizer().encode_ordinary(text))
    batches = [[(None, ("web", "en", "hello there world")), (None, ("web", "en", "a")), (None, (None, "de", None))],
               [(("web", "en", "a"), None), (("web", "en", "hello there world"), ("web", "fr", "bonjour"))]]
    rollup = token_counts.TokenRollup(spark, scratch)
    assert rollup.totals().count() == 0
    totals = lambda: {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in rollup.totals().collect()}
    assert rollup.commit(0, spark.createDataFrame(batches[0], kind), "v1")
    assert totals() == {("web", "en"): (2, count("hello there world") + count("a")), (None, "de"): (1, 0)}
    with pytest.raises(ValueError):
        rollup.commit(2, spark.createDataFrame(batches[1], kind), "v1")
    for first in (True, False):
        assert rollup.commit(1, spark.createDataFrame(batches[1], kind), "v1") is first
        assert totals() == {("web", "fr"): (1, count("bonjour")), (None, "de"): (1, 0)}


def test_token_totals_across_tokenizer_versions(spark, scratch, tmp_path):
    """A made-up second vocabulary of single bytes counts other tokens for the same text."""
    single = tmp_path / "bytes.tiktoken"
    single.write_text("".join(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256)))
    files = {"v1": None, "v2": str(single)}
    counts = {name: lambda text, path=path: len(token_counts.load_tokenizer(path).encode_ordinary(text)) for name, path in files.items()}
    rnd, live, rollup = random.Random(4), {}, token_counts.TokenRollup(spark, scratch)
    side = "struct<source:string,lang:string,text:string,tokenizer:string>"
    for batch, version in enumerate(("v1", "v2", "v2", "v1")):
        changes = []
        for doc in rnd.sample(range(30), 20):
            before = live.pop(doc, None)
            if rnd.random() < 0.7:
                live[doc] = (rnd.choice("ab"), "en", "words and more " * rnd.randrange(4), version)
            changes.append((before, live.get(doc)))
        rollup.commit(batch, spark.createDataFrame(changes, f"before {side}, after {side}"), version, files[version], files)
        expected = Counter()
        for source, lang, text, name in live.values():
            expected += Counter({(source, lang, name, "docs"): 1, (source, lang, name, "tokens"): counts[name](text)})
        found = Counter()
        for r in rollup.totals().collect():
            found += Counter({(r.source, r.lang, r.tokenizer, "docs"): r.n_docs, (r.source, r.lang, r.tokenizer, "tokens"): r.n_tokens})
            assert r.n_docs > 0 and r.n_tokens >= 0
        assert found == expected
