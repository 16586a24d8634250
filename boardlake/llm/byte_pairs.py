"""Byte-level byte-pair encoding of Arrow text batches.

Words are encoded once and remembered: a text is cut at its single
spaces, every distinct chunk is looked up, and only unseen chunks reach
the merge loop. The merge loop keeps, for many short words at a time,
one contiguous row of parts and one of the ranks of adjacent parts. It
scans each row for its minimum, merges there, deletes the boundary and
refreshes the two neighbouring ranks.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import regex

#: The split pattern of byte-level vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between two characters that aren't white space always starts a new word.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Words of more bytes than this merge through a heap: scanning their ranks again and again is quadratic.
ROW_BYTES = 256
NO_PAIR = np.int32(2**31 - 1)
ID_BITS = 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    shown = {b: chr(b) for b in printable}
    spare = iter(range(256, 512))
    return [shown[b] if b in shown else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a ``tokenizers`` byte-level BPE file.

    ``definition`` is the file's JSON text. Files with a normaliser, a
    prefix space or special tokens that swallow white space follow other
    rules and are refused.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        special = spec["added_tokens"]
        if (model["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
            raise ValueError("not a plain byte-level BPE vocabulary")
        ids, shown = model["vocab"], byte_characters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        left = np.array([ids[a] for a, _ in merges], np.int64)
        right = np.array([ids[b] for _, b in merges], np.int64)
        keys = (left << ID_BITS) + right
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.byte_ids = np.array([ids[c] for c in shown], np.int32)
        self.special = {t["content"]: t["id"] for t in special}
        value = {c: b for b, c in enumerate(shown)}
        spelled = {i: bytes(value[c] for c in token) for token, i in ids.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        self.size = max(spelled) + 1
        parts = [spelled.get(i, b"") for i in range(self.size)]
        self.token_bytes = np.frombuffer(b"".join(parts), np.uint8)
        self.token_lengths = np.array([len(p) for p in parts], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths

    def spelling(self, token_id: int) -> bytes:
        start = self.token_starts[token_id]
        return self.token_bytes[start:start + self.token_lengths[token_id]].tobytes()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids; ``NO_PAIR`` where they don't merge."""
        keys = (left.astype(np.int64) << ID_BITS) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of ragged ``ids``, cut at ``offsets``; bytes that aren't UTF-8 become U+FFFD."""
        data, ends = gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids])
        cuts = np.concatenate(([0], ends))[offsets]
        raw = data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs of ``values`` that begin at ``starts``; also return where each ends in the result."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)], ends


def merge_rows(vocab: Vocabulary, parts: np.ndarray) -> np.ndarray:
    """Merge each row of part ids to its end; rows are padded with -1."""
    done = np.full_like(parts, -1)
    rows, columns = np.arange(len(parts)), np.arange(parts.shape[1])
    ranks = np.full(parts.shape, NO_PAIR)
    ranks[:, :-1] = vocab.ranks(parts[:, :-1], parts[:, 1:])
    while len(rows):
        at = ranks.argmin(axis=1)
        best = np.take_along_axis(ranks, at[:, None], 1)[:, 0]
        going = best != NO_PAIR
        if not going.all():
            done[rows[~going]] = parts[~going]
            rows, parts, ranks, at, best = rows[going], parts[going], ranks[going], at[going], best[going]
            if not len(rows):
                break
        every = np.arange(len(rows))
        parts[every, at] = vocab.merged[best]
        # Delete the boundary behind the merged part: what follows moves one place to the left.
        keep = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
        parts = np.take_along_axis(parts, keep, 1)
        parts[:, -1] = -1
        ranks = np.take_along_axis(ranks, np.minimum(columns + (columns >= at[:, None]), len(columns) - 1), 1)
        ranks[:, -1] = NO_PAIR
        after = np.minimum(at + 1, len(columns) - 1)
        ranks[every, at] = np.where(after > at, vocab.ranks(parts[every, at], parts[every, after]), NO_PAIR)
        before = np.maximum(at - 1, 0)
        ranks[every, before] = np.where(at > 0, vocab.ranks(parts[every, before], parts[every, at]), ranks[every, before])
    return done


def merge_long(vocab: Vocabulary, parts: list[int]) -> list[int]:
    """Merge one long word through a heap of its pairs."""
    after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
    first = vocab.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
    heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NO_PAIR]
    heapq.heapify(heap)
    known: dict[tuple[int, int], int] = {}

    def push(i: int, j: int) -> None:
        pair = parts[i], parts[j]
        if pair not in known:
            known[pair] = int(vocab.ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
        if known[pair] != NO_PAIR:
            heapq.heappush(heap, (known[pair], i, *pair))

    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j < 0 or parts[j] != right:
            continue
        parts[i], parts[j], after[i] = int(vocab.merged[rank]), -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
            push(i, after[i])
        if before[i] >= 0:
            push(before[i], i)
    return [p for p in parts if p >= 0]


def encode_words(vocab: Vocabulary, raw: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each word, joined, and how many each has; ``raw`` holds the words' bytes, cut by ``sizes``."""
    starts = np.cumsum(sizes) - sizes
    flat = vocab.byte_ids[np.frombuffer(raw, np.uint8)]
    counts = np.zeros(len(sizes), np.int64)
    groups: list[tuple[np.ndarray, np.ndarray]] = []
    low = 0
    for high in (4, 8, 12, 16, 24, 32, 64, 128, ROW_BYTES):
        chosen = np.flatnonzero((sizes > low) & (sizes <= high))
        low = high
        step = max(1, 2**20 // high)
        for k in range(0, len(chosen), step):
            some = chosen[k:k + step]
            columns = np.arange(high)
            inside = columns < sizes[some][:, None]
            parts = np.where(inside, flat[np.where(inside, starts[some][:, None] + columns, 0)], -1).astype(np.int32)
            merged = merge_rows(vocab, parts)
            counts[some] = (merged >= 0).sum(axis=1)
            groups.append((some, merged[merged >= 0]))
    for i in np.flatnonzero(sizes > ROW_BYTES).tolist():
        merged = np.array(merge_long(vocab, flat[starts[i]:starts[i] + sizes[i]].tolist()), np.int32)
        counts[i] = len(merged)
        groups.append((np.array([i]), merged))
    out = np.empty(int(counts.sum()), np.int32)
    places = np.cumsum(counts) - counts
    for some, ids in groups:
        lengths = counts[some]
        ends = np.cumsum(lengths)
        out[np.repeat(places[some] - (ends - lengths), lengths) + np.arange(len(ids))] = ids
    return out, counts


class TextEncoder:
    """Encodes texts chunk by chunk, remembering the chunks of recent texts.

    The memory is emptied once it holds ``memory_chars``. Without
    ``special_tokens`` their strings in a text are ordinary text.
    """

    IRREGULAR = -1

    def __init__(self, vocab: Vocabulary, special_tokens: bool = True, memory_chars: int = 14_000_000):
        self.vocab, self.memory_chars = vocab, memory_chars
        self.special = vocab.special if special_tokens else {}
        by_length = sorted(self.special, key=len, reverse=True)
        self.cut_special = re.compile("(" + "|".join(map(re.escape, by_length)) + ")") if by_length else None
        self.forget()

    def forget(self) -> None:
        # A chunk's key is its text if a space precedes it, else its text behind a space.
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self.chars = 0

    def remember(self, keys: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.known.update(zip(keys, range(len(self.counts), len(self.counts) + len(keys))))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(counts) - counts))
        self.ids, self.counts = np.concatenate((self.ids, ids)), np.concatenate((self.counts, counts))

    def learn_letters(self, keys: list[str]) -> None:
        """Encode chunks of letters only, each behind a space: they are one word each."""
        raw = (" " + " ".join(keys)).encode()
        sizes = np.diff(np.flatnonzero(np.frombuffer(raw + b" ", np.uint8) == 32))
        self.chars += len(raw) + 40 * len(keys)
        self.remember(keys, *encode_words(self.vocab, raw, sizes))

    def learn(self, chunks: list[tuple[str, str]]) -> None:
        """Encode any chunks, given as (key, text)."""
        split = [WORDS.findall(text) for _, text in chunks]
        order = {w: i for i, w in enumerate(set().union(*split))}
        raw = [w.encode() for w in order]
        ids, counts = encode_words(self.vocab, b"".join(raw), np.fromiter(map(len, raw), np.int64, len(raw)))
        per_chunk = np.fromiter(map(len, split), np.int64, len(split))
        chosen = np.fromiter((order[w] for words in split for w in words), np.int64, int(per_chunk.sum()))
        joined, ends = gather(ids, (np.cumsum(counts) - counts)[chosen], counts[chosen])
        self.chars += sum(len(text) + 40 for _, text in chunks)
        self.remember([key for key, _ in chunks], joined, np.diff(np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(per_chunk)))]))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and where each text's begin and end in them."""
        if self.chars > self.memory_chars:
            self.forget()
        lines: list[list[str]] = []
        for text in texts:
            chunks = text.split(" ")
            chunks[0] = " " + chunks[0]
            lines.append(chunks)
        unseen = set().union(*lines).difference(self.known)
        if letters := list(filter(str.isalpha, unseen)):
            self.learn_letters(letters)
        others = []
        for key in unseen.difference(letters):
            bare = key.removeprefix(" ")
            if not bare or bare[0].isspace() or bare[-1].isspace():
                self.known[key] = self.IRREGULAR
            else:
                others.append((key, bare if bare != key else " " + key))
        self.learn(others)
        found = [np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks)) for chunks in lines]
        for i, text in enumerate(texts):
            if (found[i] < 0).any() or self.cut_special and self.cut_special.search(text):
                found[i] = self.irregular(text)
        chosen = np.concatenate(found) if found else np.empty(0, np.int64)
        ids, ends = gather(self.ids, self.starts[chosen], self.counts[chosen])
        return ids, np.concatenate(([0], ends))[np.cumsum([0, *map(len, found)])]

    def irregular(self, text: str) -> np.ndarray:
        """The chunks of a text with runs of white space or special tokens."""
        keys: list[tuple[str, str]] = []
        for k, part in enumerate(self.cut_special.split(text) if self.cut_special else [text]):
            if k % 2:
                if (key := "  s" + part) not in self.known:
                    self.remember([key], np.array([self.special[part]], np.int32), np.ones(1, np.int64))
                keys.append((key, part))
            elif part:
                first, *rest = SAFE_CUT.split(part)
                keys += [("  f" + first, first), *(("  r" + c, " " + c) for c in rest)]
        self.learn([(k, t) for k, t in dict(keys).items() if k not in self.known])
        return np.fromiter((self.known[k] for k, _ in keys), np.int64, len(keys))
