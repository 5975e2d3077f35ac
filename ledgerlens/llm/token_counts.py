"""Exact token counts from a byte-level BPE vocabulary compiled to a finite-state transducer.

The transducer reads a word byte by byte. Each transition says how the number of tokens
changes, so the count of a word is the sum along its path, and no list of tokens is ever
made. That works because the best tokens of a word's beginning are those of a shorter
beginning plus one last token, and a token may follow another exactly if the vocabulary
encodes the two together as these two. A state holds what later bytes can depend on: for
each position where a token may still be open, its place in the tree of tokens, the token
before it and the count since.

The words of many texts are read side by side: one step takes the next byte of them all and
moves every place where a token may be open. Words met before keep their counts in a table.
Words longer than ``LONG`` bytes are rare but would need as many steps, so they are read one
by one through states that hold all open places at once. These are compiled when a word first
reaches them and kept for the life of a worker, up to ``MOST_STATES``; then compilation starts
afresh.

Between a word and white space the transducer is always back in its start state. Texts are
cut there into chunks, so each chunk's map from entry to exit state is a constant, and
composing the maps in order leaves a running sum. That bounds the memory for very long texts.

Defined results for odd input: NULL and empty texts have 0 bytes and tokens; rows that
repeat an id each get their row.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole

LIMIT = 1024
MOST_STATES = 150_000
MOST_WORDS = 300_000
MOST_PAIRS = 1 << 20
CHUNK = 1 << 20
#: Bytes of a word that is read alone.
LONG = 64

#: A character that no text holds; it stands after each text of a chunk.
END = "\ud800"
SPACE, LETTER, NUMBER, OTHER, ENDING = range(5)


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself, or the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merge ranks and the tree of tokens by their bytes."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        if parts["model"]["type"] != "BPE" or (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["normalizer"]:
            raise ValueError("only byte-level BPE vocabularies without a normalizer can be compiled")
        byte = printable_bytes()
        special = [t["content"] for t in parts["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        names = {name: i for name, i in parts["model"]["vocab"].items() if name not in special}
        self.tokens = {i: bytes(byte[c] for c in name) for name, i in names.items()}
        self.ids = {token: i for i, token in self.tokens.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"])
        self.ranks = {(names[a], names[b]): rank for rank, (a, b) in enumerate(pairs)}
        #: How a token is made: the rank of its merge and the two tokens merged; single bytes have none.
        self.made = {i: (-1, i, i) for i in names.values()}
        for (a, b), rank in reversed(self.ranks.items()):
            self.made[self.ids[self.tokens[a] + self.tokens[b]]] = rank, a, b
        self.tree: list[dict[int, int]] = [{}]
        self.ends = [-1]
        for token, i in self.ids.items():
            node = 0
            for value in token:
                if value not in self.tree[node]:
                    self.tree[node][value] = len(self.tree)
                    self.tree.append({})
                    self.ends.append(-1)
                node = self.tree[node][value]
            self.ends[node] = i

    def encode(self, word: bytes) -> list[int]:
        """The tokens of a short word, by merging the pair of lowest rank first."""
        ids = [self.ids[bytes([value])] for value in word]
        while pairs := [(self.ranks[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in self.ranks]:
            _, i = min(pairs)
            ids[i : i + 2] = [self.ids[self.tokens[ids[i]] + self.tokens[ids[i + 1]]]]
        return ids

    def stay_apart(self, before: int, token: int) -> bool:
        """Whether two tokens in a row are encoded as these two.

        Goes back through the merges that made them. Each pair of pieces that stood at the border
        would have merged across it if that merge came before those that took the pieces in;
        of merges of one rank the leftmost comes first.
        """
        until_left = until_right = len(self.ranks)
        while True:
            across = self.ranks.get((before, token))
            if across is not None and across < until_left and across <= until_right:
                return False
            left, right = self.made[before], self.made[token]
            if left[0] > right[0]:
                until_left, _, before = left
            elif right[0] >= 0:
                until_right, token, _ = right
            else:
                return True


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """For each code point whether it is white space, a letter, a number or something else."""
    every = "".join(map(chr, range(0x110000)))
    found = np.full(len(every), OTHER, dtype=np.uint8)
    for kind, name in ((SPACE, "White_Space"), (LETTER, "L"), (NUMBER, "N")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            found[run.start() : run.end()] = kind
    found[ord(END)] = ENDING
    return found


def word_starts(text: str) -> np.ndarray:
    """Where the byte-level tokenizer starts a new word, for texts that each end with ``END``.

    Words are runs of letters, of numbers, of white space or of other characters. The last white
    space before a word stands alone, or belongs to the word if it is a plain space. The endings
    's, 't, 'm, 'd, 're, 've and 'll are words of their own.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = kinds()[points]
    starts = np.ones(len(points), dtype=bool)
    starts[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == ENDING)
    led = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != ENDING))
    starts[led] = True
    starts[led[points[led] == ord(" ")] + 1] = False

    quotes = np.flatnonzero((points == ord("'")) & starts)
    quotes = quotes[kind[quotes + 1] == LETTER]
    first, second = points[quotes + 1], points[quotes + 2]
    one = np.isin(first, [ord(c) for c in "stmd"])
    two = np.logical_or.reduce([(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")])
    starts[quotes[one | two] + 1] = False
    starts[quotes[one] + 2] = True
    starts[quotes[two] + 3] = True
    return np.flatnonzero(starts)


class Tree:
    """The tree of tokens as arrays: which bytes lead on from a node, as bits, and where to."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        edges = sorted((node << 8 | value, child) for node, children in enumerate(vocabulary.tree) for value, child in children.items())
        keys, self.children = np.array(edges).T
        self.bits = np.zeros(len(vocabulary.tree) * 4, dtype=np.uint64)
        np.bitwise_or.at(self.bits, keys >> 6, np.uint64(1) << (keys & 63).astype(np.uint64))
        held = np.bitwise_count(self.bits).astype(np.int64)
        self.before = np.cumsum(held) - held
        self.ends = np.array(vocabulary.ends)

    def step(self, nodes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the nodes lead on by their byte, and the nodes reached."""
        keys = nodes << 8 | values
        bits, bit = self.bits[keys >> 6], np.uint64(1) << (keys & 63).astype(np.uint64)
        on = np.flatnonzero(bits & bit)
        return on, self.children[self.before[keys[on] >> 6] + np.bitwise_count(bits[on] & (bit[on] - np.uint64(1)))]


class Transducer(dict):
    """Counts the tokens of texts. As a mapping: the number of tokens of each long word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.tree = Tree(vocabulary)
        #: Counts of words of at most 15 bytes, each at the one place that its bytes lead to.
        self.known = np.zeros((MOST_WORDS, 3), dtype=np.uint64)
        self.latest = np.zeros(MOST_WORDS, dtype=np.int64)
        #: Pairs of tokens, doubled, plus 1 if the second may follow the first.
        self.pairs = np.full(MOST_PAIRS, -1)
        self.restart()

    def restart(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.open = {start: 0}, [start]
        self.moves: dict[int, tuple[int, int]] = {}
        self.follows: dict[tuple[int, int], bool] = {}

    def may_follow(self, before: int, token: int) -> bool:
        known = self.follows.get((before, token))
        if known is None:
            if len(self.follows) > MOST_STATES:
                self.follows.clear()
            known = before < 0 or self.vocabulary.stay_apart(before, token)
            self.follows[before, token] = known
        return known

    def move(self, state: int, value: int) -> tuple[int, int]:
        """The next state and the change of the count; compiled here on first use."""
        still, last, change = [], -1, 0
        for node, before, since in self.open[state]:
            node = self.vocabulary.tree[node].get(value)
            if node is None:
                continue
            still.append((node, before, since))
            token = self.vocabulary.ends[node]
            if last < 0 and token >= 0 and self.may_follow(before, token):
                last, change = token, 1 - since
        reached = (*((node, before, since + change) for node, before, since in still), (0, last, 0))
        number = self.states.setdefault(reached, len(self.open))
        if number == len(self.open):
            self.open.append(reached)
        self.moves[state << 8 | value] = number, change
        return number, change

    def __missing__(self, word: bytes) -> int:
        if len(self.open) > MOST_STATES:
            self.restart()
        state, count, moves = 0, 0, self.moves
        for value in word:
            state, change = moves.get(state << 8 | value) or self.move(state, value)
            count += change
        if len(self) > MOST_WORDS:
            self.clear()
        self[word] = count
        return count

    def all_may_follow(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        pairs = before + 1 << 32 | tokens
        places = (pairs * 0x1E3779B97F4A7C15 >> 32) % MOST_PAIRS
        found = self.pairs[places]
        missing = np.flatnonzero(found >> 1 != pairs)
        if len(missing):
            asked, each = np.unique(pairs[missing], return_inverse=True)
            follow = [self.may_follow((pair >> 32) - 1, pair & 0xFFFFFFFF) for pair in asked.tolist()]
            found[missing] = (asked << 1 | np.array(follow))[each]
            self.pairs[places[missing]] = found[missing]
        return (found & 1).astype(bool)

    def read(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of each word, read side by side."""
        counts = np.zeros(len(starts), dtype=np.int64)
        words = np.arange(len(starts))
        # One entry per place where a token may be open: its word, node, the token before and the count up to there.
        node, before, since = np.zeros_like(words), np.full_like(words, -1), np.zeros_like(words)
        for nth in range(sizes.max(initial=0)):
            going = np.flatnonzero(sizes[words] > nth)
            on, node = self.tree.step(node[going], text[starts[words[going]] + nth])
            going = going[on]
            words, before, since = words[going], before[going], since[going]
            tokens = self.tree.ends[node]
            ended = np.flatnonzero(tokens >= 0)
            ended = ended[self.all_may_follow(before[ended], tokens[ended])]
            counts[words[ended]] = since[ended] + 1
            node = np.concatenate([node, np.zeros_like(ended)])
            before = np.concatenate([before, tokens[ended]])
            since = np.concatenate([since, since[ended] + 1])
            words = np.concatenate([words, words[ended]])
        return counts

    def words(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of each word; ``text`` goes on for 16 bytes after the last."""
        counts = np.zeros(len(starts), dtype=np.int64)
        long = sizes > LONG
        counts[long] = [self[text[at : at + size].tobytes()] for at, size in zip(starts[long], sizes[long])]
        middle = (sizes > 15) & ~long
        counts[middle] = self.read(text, starts[middle], sizes[middle])

        short = np.flatnonzero(sizes <= 15)
        starts, sizes = starts[short], sizes[short]
        eight = np.lib.stride_tricks.sliding_window_view(text, 8)
        low, high = (np.ascontiguousarray(eight[starts + skip]).view("<u8")[:, 0] for skip in (0, 8))
        # Only the word's own bytes, and its size in the last one.
        cut = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
        low = low & cut[np.minimum(sizes, 8)]
        high = high & cut[np.maximum(sizes - 8, 0)] | sizes.astype(np.uint64) << np.uint64(56)
        mixed = (low ^ high * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        places = ((mixed >> np.uint64(32)) % np.uint64(len(self.known))).astype(np.int64)
        missing = np.arange(len(short))
        while True:
            known = self.known[places[missing]]
            same = (known[:, 0] == low[missing]) & (known[:, 1] == high[missing])
            counts[short[missing[same]]] = known[same, 2]
            missing = missing[~same]
            if not len(missing):
                return counts
            # Of words that share a place, one is read at a time.
            self.latest[places[missing]] = missing
            new = missing[self.latest[places[missing]] == missing]
            self.known[places[new]] = np.column_stack([low[new], high[new], self.read(text, starts[new], sizes[new]).astype(np.uint64)])

    def count_all(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; special strings count as one token each."""
        special, counts = self.vocabulary.special, np.zeros(len(texts), dtype=np.int64)
        held, owners, size = [], [], 0

        def flush() -> None:
            text = END.join([*held, ""])
            data = np.frombuffer(text.encode("utf-8", "surrogatepass") + bytes(16), dtype=np.uint8)
            starts = word_starts(text)
            starts = np.flatnonzero(data[:-16] & 0xC0 != 0x80)[starts]
            ends = data[starts] == 0xED
            ends[ends] = data[starts[ends] + 1] >= 0xA0
            sizes = np.diff(starts, append=len(data) - 16)
            tokens = np.zeros(len(starts), dtype=np.int64)
            tokens[~ends] = self.words(data, starts[~ends], sizes[~ends])
            np.add.at(counts, owners, np.diff(np.cumsum(tokens)[ends], prepend=0))

        for nth, text in enumerate(texts):
            parts = special.split(text) if special else [text]
            counts[nth] += len(parts) - 1
            for part in parts:
                for chunk in chunks(part):
                    held.append(chunk)
                    owners.append(nth)
                    size += len(chunk)
                    if size >= CHUNK:
                        flush()
                        held, owners, size = [], [], 0
        flush()
        return counts

    def count(self, text: str) -> int:
        """The number of tokens of one text."""
        return int(self.count_all([text])[0])


def chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """Pieces of about ``size`` characters that end where a word does and white space follows."""
    start, border = 0, regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
    while len(text) - start > size and (end := border.search(text, start + size)):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


@lru_cache(maxsize=1)
def compiled(definition: str) -> Transducer:
    """One transducer per worker process, so that its states serve all its tasks."""
    return Transducer(Vocabulary(definition))


def vocabulary_file() -> str:
    """The content of the byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_counts(docs: DataFrame, definition: str, limit: int = LIMIT) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit. ``definition`` is the vocabulary file's content."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = compiled(definition)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": transducer.count_all(batch["text"].tolist())})

    texts = docs.select(F.col("doc_id").cast("long"), F.octet_length(whole()).cast("long").alias("n_bytes"), whole().alias("text"))
    counted = texts.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
