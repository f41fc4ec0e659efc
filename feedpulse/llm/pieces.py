"""SentencePiece byte-pair encoding of whole Arrow columns by suffix-array matching.

Text splits before every run of spaces, where no piece can cross, and each distinct
segment of a batch is encoded once. The segments' joined text gets a suffix array; a
binary search finds the range of suffixes that start with each piece, which yields every
place where a piece could stand. These edges are sorted by position and relaxed from
left to right: each position keeps the one piece that byte-pair encoding of the text up
to there ends with.

That piece follows from its neighbour alone. Two adjacent pieces stay apart only if no
merge across their border would have come before the merges that formed them; undoing
those merges latest first finds out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedpulse.llm.words import running_sum, scramble, slices, span_hashes, text_bytes

SPACE = "▁"
UNKNOWN = -2
START = -1
#: Characters of distinct segments that one suffix array covers.
INDEX_CHARACTERS = 200_000
#: Distinct segments whose ids a task keeps for its next batches.
MOST_KNOWN = 2_000_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-pair model: pieces by id, which pairs merge, and how each piece was merged."""

    texts: list[str]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    maybe: np.ndarray
    usable: np.ndarray
    bytes_of: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file of the byte-pair kind with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        texts = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
        scores = {i: model.get_score(i) for i in range(n) if not special[i]}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rank = np.array([order[scores[i]] if i in scores else -1 for i in range(n)], np.int64)
        bytes_of = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        return cls.build(texts, rank, np.array(special), bytes_of)

    @classmethod
    def build(cls, texts: list[str], rank: np.ndarray, special: np.ndarray, bytes_of: np.ndarray) -> Vocabulary:
        ids = {t: i for i, t in enumerate(texts) if not special[i]}
        if any(SPACE in t.lstrip(SPACE) for t in ids):
            raise ValueError("a piece holds a space behind other characters; text can't be split at spaces")
        left, right = np.arange(len(texts)), np.arange(len(texts))
        usable = ~special
        merged = {}
        for text, i in ids.items():
            for cut in range(1, len(text)):
                a, b = ids.get(text[:cut]), ids.get(text[cut:])
                if a is not None and b is not None:
                    merged[a << 32 | b] = rank[i]
            if len(text) > 1:
                parts = merge(text, ids, rank)
                usable[i] = parts is not None
                if parts:
                    left[i], right[i] = parts
        keys = np.array(sorted(merged), np.int64)
        maybe = np.zeros(1 << 22, bool)
        maybe[pair_slot(keys)] = True
        return cls(texts, rank, left, right, keys, np.array([merged[k] for k in keys.tolist()], np.int64),
                   maybe, usable, bytes_of)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether byte-pair encoding leaves piece ``a`` before piece ``b`` as they are."""
        out = np.ones(len(a), bool)
        at = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[at], b[at]
        limit = np.full(len(at), np.iinfo(np.int64).max)
        while len(at):
            crossing = np.full(len(at), np.iinfo(np.int64).max)
            keys = a.astype(np.int64) << 32 | b
            likely = np.flatnonzero(self.maybe[pair_slot(keys)])
            near = np.minimum(np.searchsorted(self.pair_keys, keys[likely]), len(self.pair_keys) - 1)
            same = self.pair_keys[near] == keys[likely]
            crossing[likely[same]] = 2 * self.pair_ranks[near[same]]
            joined = crossing < limit
            out[at[joined]] = False
            # Of equal ranks the leftmost merges first, so the right piece was formed later.
            formed_a = np.where(self.left[a] == a, -1, 2 * self.rank[a])
            formed_b = np.where(self.left[b] == b, -1, 2 * self.rank[b] + 1)
            undo_a = formed_a > formed_b
            go_on = ~joined & (np.maximum(formed_a, formed_b) >= 0)
            limit = np.where(undo_a, formed_a, formed_b)[go_on]
            a, b = np.where(undo_a, self.right[a], a)[go_on], np.where(undo_a, b, self.left[b])[go_on]
            at = at[go_on]
        return out


def pair_slot(keys: np.ndarray) -> np.ndarray:
    return (scramble(keys.astype(np.uint64)) >> np.uint64(42)).astype(np.int64)


def merge(text: str, ids: dict[str, int], rank: np.ndarray) -> tuple[int, int] | None:
    """The last two parts that byte-pair encoding joins to ``text``; None if it never gets there."""
    parts = list(text)
    while len(parts) > 2:
        found = [(rank[i], k) for k in range(len(parts) - 1) if (i := ids.get(parts[k] + parts[k + 1])) is not None]
        if not found:
            return None
        k = min(found)[1]
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return (ids[parts[0]], ids[parts[1]]) if all(p in ids for p in parts) else None


@dataclass
class Encoder:
    """Encodes texts of one vocabulary; keeps the vocabulary as arrays over its own characters."""

    vocabulary: Vocabulary

    def __post_init__(self) -> None:
        self.forget()
        v = self.vocabulary
        self.ids = np.array([i for i in np.flatnonzero(v.usable).tolist()], np.int32)
        texts = [v.texts[i] for i in self.ids.tolist()]
        self.sizes = np.array([len(t) for t in texts])
        self.alphabet = np.unique(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32))
        self.letters = np.zeros((len(texts), self.sizes.max()), np.int64)
        for row, text in zip(self.letters, texts):
            row[:len(text)] = self.letter_ids(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        written = [b if not t else t for t, b in zip(
            ["" if s else t.replace(SPACE, " ") for t, s in zip(v.texts, ~v.usable)], [b""] * len(v.texts))]
        plain = [w.encode() if isinstance(w, str) else w for w in written]
        for byte, i in enumerate(v.bytes_of.tolist()):
            plain[i] = bytes([byte])
        self.plain_sizes = np.array([len(p) for p in plain])
        self.plain_starts = np.concatenate([[0], np.cumsum(self.plain_sizes)[:-1]])
        self.plain = np.frombuffer(b"".join(plain), np.uint8)

    def letter_ids(self, code_points: np.ndarray) -> np.ndarray:
        """1 and up for characters that pieces use, 0 for others."""
        near = np.minimum(np.searchsorted(self.alphabet, code_points), len(self.alphabet) - 1)
        return np.where(self.alphabet[near] == code_points, near + 1, 0)

    def suffix_array(self, letters: np.ndarray) -> np.ndarray:
        """Positions in the order of the text that follows them, as far as the longest piece reaches."""
        rank, reach = letters, 1
        while True:
            ahead = np.zeros_like(rank)
            ahead[:-reach] = rank[reach:]
            keys = rank * (int(rank.max()) + 1) + ahead
            order = np.argsort(keys)
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(np.concatenate([[1], np.diff(keys[order]) != 0]))
            reach *= 2
            if reach >= self.letters.shape[1]:
                return order

    def occurrences(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every ``(position, piece row)`` at which a piece stands in the text."""
        order = self.suffix_array(letters)
        padded = np.concatenate([letters, np.zeros(self.letters.shape[1], np.int64)])
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), len(order))
        for depth in range(self.letters.shape[1]):
            live = np.flatnonzero((self.sizes > depth) & (low < high))
            wanted = self.letters[live, depth]
            bounds = []
            for above in (0, 1):
                a, b = low[live].copy(), high[live].copy()
                while (a < b).any():
                    middle = (a + b) // 2
                    less = (padded[order[np.minimum(middle, len(order) - 1)] + depth] < wanted + above) & (a < b)
                    a, b = np.where(less, middle + 1, a), np.where(less | (a >= b), b, middle)
                bounds.append(a)
            low[live], high[live] = bounds
        sizes = high - low
        first = np.cumsum(sizes) - sizes
        pieces = np.repeat(np.arange(len(self.ids)), sizes)
        return order[np.arange(len(pieces)) - first[pieces] + low[pieces]], pieces

    def relax(self, letters: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """For each position the length of the piece that ends behind it, and that piece.

        ``begins`` holds the first position of each segment; pieces stay inside segments.
        """
        at, pieces = self.occurrences(letters)
        strange = np.flatnonzero(letters == 0)
        at = np.concatenate([at, strange])
        tokens = np.concatenate([self.ids[pieces], np.full(len(strange), UNKNOWN, np.int32)])
        sizes = np.concatenate([self.sizes[pieces], np.ones(len(strange), np.int64)])
        last = at + sizes - 1
        lengths = np.diff(np.append(begins, len(letters)))
        depths = np.arange(len(letters)) - np.repeat(begins, lengths)
        depth = depths[np.minimum(last, len(letters) - 1)]
        # By depth in the segment, then position, then the longest piece first.
        keys = (depth << 40 | last << 8) - sizes
        order = np.argsort(keys)
        order = order[(depth[order] >= sizes[order] - 1) & (last[order] < len(letters))]
        at, tokens, sizes, last, depth = (x[order] for x in (at, tokens, sizes, last, depth))
        edges = np.searchsorted(depth, np.arange(int(depth[-1]) + 2))
        token, size = np.full(len(letters) + 1, START, np.int64), np.zeros(len(letters), np.int64)
        opens = np.zeros(len(letters), bool)
        opens[begins] = True
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            ends = last[lo:hi]
            choice = lo + np.flatnonzero(np.concatenate([[True], ends[1:] != ends[:-1]]))
            while len(choice):
                before = np.where(opens[at[choice]], START, token[at[choice] - 1])
                good = self.vocabulary.apart(before, tokens[choice])
                done = choice[good]
                token[last[done]], size[last[done]] = tokens[done], sizes[done]
                choice = choice[~good] + 1
        return np.stack([size, token[:-1]])

    def segments(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all segments in a row, and where each segment's ids begin."""
        parts, sizes = [], []
        lo = 0
        lengths = np.cumsum([len(t) for t in texts])
        while lo < len(texts):
            hi = max(lo + 1, int(np.searchsorted(lengths, (lengths[lo - 1] if lo else 0) + INDEX_CHARACTERS)))
            decoded = [t.decode("utf-8", "replace").replace(" ", SPACE) for t in texts[lo:hi]]
            points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
            count = np.array([len(t) for t in decoded])
            begins = np.cumsum(count) - count
            size, token = self.relax(self.letter_ids(points), begins)
            position = begins + count - 1
            rows, kept_at, kept = np.arange(len(count)), [], []
            while len(rows):
                kept_at.append(np.stack([rows, position]))
                kept.append(token[position])
                position = position - size[position]
                on = position >= begins[rows]
                rows, position = rows[on], position[on]
            where, found = np.concatenate(kept_at, axis=1), np.concatenate(kept)
            order = np.argsort(where[1])
            ids, rows = found[order], where[0][order]
            strange = np.flatnonzero(ids == UNKNOWN)
            raw = [chr(c).encode() for c in points[where[1][order[strange]]].tolist()]
            copies = np.ones(len(ids), np.int64)
            copies[strange] = [len(b) for b in raw]
            ids, rows = np.repeat(ids, copies), np.repeat(rows, copies)
            ids[ids == UNKNOWN] = self.vocabulary.bytes_of[np.frombuffer(b"".join(raw), np.uint8)]
            parts.append(ids.astype(np.int32))
            sizes.append(np.bincount(rows, minlength=len(count)))
            lo = hi
        sizes = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
        return (np.concatenate(parts) if parts else np.empty(0, np.int32)), sizes

    def learn(self, distinct: np.ndarray, text_of) -> None:
        """Encode the segments that earlier batches have not; forget all when they are too many."""
        if len(self.known) > MOST_KNOWN:
            self.forget()
        near = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = near < len(self.known)
        new[inside] = self.known[near[inside]] != distinct[inside]
        new = np.flatnonzero(new)
        if len(new):
            ids, sizes = self.segments(text_of(new))
            known = np.concatenate([self.known, distinct[new]])
            order = np.argsort(known)
            starts = np.concatenate([self.known_starts, len(self.known_ids) + np.cumsum(sizes) - sizes])
            self.known, self.known_starts = known[order], starts[order]
            self.known_sizes = np.concatenate([self.known_sizes, sizes])[order]
            self.known_ids = np.concatenate([self.known_ids, ids])

    def forget(self) -> None:
        self.known, self.known_ids = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.known_starts = self.known_sizes = np.empty(0, np.int64)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Piece ids of each text; null and empty texts have none."""
        data, offsets = text_bytes(column)
        size = np.diff(offsets)
        filled = size > 0
        starts = np.cumsum(size + filled) - size - filled
        joined = np.full(int((size + filled).sum()), 0x20, np.uint8)
        keep = np.ones(len(joined), bool)
        keep[starts[filled]] = False
        joined[keep] = data[offsets[0]:offsets[-1]]
        space = joined == 0x20
        opens = np.concatenate([space[:1], space[1:] & ~space[:-1]])
        opens[starts[filled]] = True
        begin = np.flatnonzero(opens)
        end = np.append(begin[1:], len(joined))
        hashes = np.empty(len(begin), np.uint64)
        for lo, hi in slices(np.append(begin, len(joined))):
            a, b = begin[lo], end[hi - 1]
            hashes[lo:hi] = span_hashes(running_sum(joined[a:b].astype(np.uint64) + np.uint64(1)), begin[lo:hi] - a, end[lo:hi] - a)
        _, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        distinct = hashes[first]
        self.learn(distinct, lambda new: [joined[a:b].tobytes() for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist())])
        at = np.searchsorted(self.known, distinct)
        ids, source, lengths = self.known_ids, self.known_starts[at], self.known_sizes[at][of]
        ends = np.cumsum(lengths)
        take = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(source[of] - (ends - lengths), lengths)
        rows = np.concatenate([[0], ends])[np.searchsorted(begin, np.append(starts, len(joined)))]
        return pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(ids[take]))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The UTF-8 text of each row of piece ids, without the space that encoding puts first."""
        out = []
        for row in ids:
            pieces = row.values.to_numpy() if row.is_valid else np.empty(0, np.int32)
            sizes = self.plain_sizes[pieces]
            ends = np.cumsum(sizes)
            at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.plain_starts[pieces] - ends + sizes, sizes)
            out.append(self.plain[at].tobytes()[1:])
        return out
