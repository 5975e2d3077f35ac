from __future__ import annotations

import os
import random

import pytest
import regex
from tokenizers import Tokenizer

from ledgerlens.llm import token_counts
from llm.helpers import by_id, documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(3)
    pieces = [*"  \n\t\r\x0b\x1c\x85\xa0 ''sstremldvabcABC0129.,!?-_éüßñ你好\U0001f600²½", "<|endoftext|>", "'ll", "'re", "the ", "tion", "ing"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)]
    return [*texts, "", "a" * 5000, "ab" * 3000, " " * 3000 + "x", "é" * 2000, "word and " * 40_000]


def test_counts_match_the_tokenizer(spark, vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    tokenizer, texts = Tokenizer.from_file(vocabulary), odd_texts()
    found = by_id(token_counts.token_counts(documents(spark, [*enumerate(texts), (-1, None)]), definition))
    for i, text in enumerate(texts):
        expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (expected, len(text.encode()), expected > 1024), repr(text[:80])
    assert (found[-1].n_tokens, found[-1].n_bytes) == (0, 0)
    assert token_counts.token_counts(documents(spark, [(1, "a")]).limit(0), definition).count() == 0


def test_restarts_and_chunks_do_not_change_counts(vocabulary, monkeypatch):
    with open(vocabulary, encoding="utf-8") as file:
        parts = token_counts.Vocabulary(file.read())
    texts = odd_texts()
    whole = [token_counts.Transducer(parts).count(t) for t in texts[:300]]
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    monkeypatch.setattr(token_counts, "MOST_WORDS", 20)
    small = token_counts.Transducer(parts)
    assert [small.count(t) for t in texts[:300]] == whole
    text = " ".join(texts[:300]).replace("<|endoftext|>", "")
    cut = list(token_counts.chunks(text, 100))
    assert len(cut) > 10 and "".join(cut) == text
    assert sum(map(small.count, cut)) == small.count(text)


def test_tokens_stay_apart_exactly_if_they_are_encoded_so():
    vocabulary = token_counts.Vocabulary(token_counts.vocabulary_file())
    rng = random.Random(11)
    tokens = [i for i, token in vocabulary.tokens.items() if len(token) <= 12]
    repeated = [i for i in tokens if len(set(vocabulary.tokens[i])) <= 2]
    starts = {}
    for i in tokens:
        starts.setdefault(vocabulary.tokens[i][:1], []).append(i)
    pairs = [(rng.choice(tokens), rng.choice(tokens)) for _ in range(4000)]
    pairs += [(rng.choice(repeated), rng.choice(repeated)) for _ in range(4000)]
    pairs += [(a, rng.choice(starts[vocabulary.tokens[a][-1:]])) for a in rng.choices(tokens, k=4000) if vocabulary.tokens[a][-1:] in starts]
    apart = [vocabulary.stay_apart(a, b) for a, b in pairs]
    assert apart == [vocabulary.encode(vocabulary.tokens[a] + vocabulary.tokens[b]) == [a, b] for a, b in pairs]
    assert 1000 < sum(apart) < len(pairs) - 1000


def test_words_start_where_the_tokenizer_splits():
    pattern = regex.compile(
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
    )
    rng = random.Random(5)
    texts = [*odd_texts(), *("".join(chr(rng.choice([rng.randrange(0x250), rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(30)) for _ in range(2000))]
    starts, expected = token_counts.word_starts(token_counts.END.join([*texts, ""])).tolist(), []
    at = 0
    for text in texts:
        expected += [*(at + word.start() for word in pattern.finditer(text)), at + len(text)]
        at += len(text) + 1
    assert starts == expected


def test_new_words_are_read_together_without_states_of_their_own(vocabulary):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice([3, 9, 14, 15, 16, 40, 63]))) for _ in range(200)) for _ in range(40)]
    transducer = token_counts.Transducer(token_counts.Vocabulary(token_counts.vocabulary_file()))
    tokenizer = Tokenizer.from_file(vocabulary)
    for some in (texts, [*texts, "z" * 64 + " " + "yx" * 33]):
        assert [transducer.count(t) for t in some] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in some]
        assert len(transducer.open) < 200
