"""SentencePiece encoding and decoding by a streaming Viterbi search."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from reclab.llm.common import kept_between_tasks, text_slices
from reclab.sources.tables import read_table

SPACE = "▁"  # how pieces write a space
NORMAL, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 3, 4, 5, 6
#: Words after which a worker starts a new store of known ids, keeping the store before, and the
#: longest word it remembers.
KNOWN_WORDS, KNOWN_CHARS = 400_000, 40
#: Pairs of neighbouring parts that a worker remembers, and what it knows of each.
KNOWN_PAIRS = 2_000_000
FITS, LONGER = 1, 2
#: Characters by which a worker looks up how long the pieces are that begin with them.
STEM = 4
#: Ways to cut a text into words, finest first: letters from other characters, or only at spaces.
#: A cut depends on nothing but the two characters around it, so words can be encoded alone if no
#: piece of the model would be cut itself. Superscript digits go with the other characters.
WORDS = (rf"{SPACE}*[^\W\d_¹²³]+|{SPACE}*(?:[^\w{SPACE}]+|[\d_¹²³]+)+|{SPACE}+",
         rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s:.+)")


@dataclass
class PieceTables:
    """What encoding needs of a model file."""

    pieces: list[str]
    kinds: list[int]
    ids: dict[str, int]
    scores: dict[str, float]
    halves: dict[str, tuple[str, str]]  # the two parts that merge into a piece
    starts: set[str]  # all beginnings of pieces
    prefix: str


def _merge(text: str, scores: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Merge the best-scored neighbours of a short text, leftmost first, until none is left;
    also returns the last two that were merged."""
    parts, merged = list(text), None
    while True:
        best, at = None, -1
        for i in range(len(parts) - 1):
            score = scores.get(parts[i] + parts[i + 1])
            if score is not None and (best is None or score > best):
                best, at = score, i
        if best is None:
            return parts, merged
        merged = parts[at], parts[at + 1]
        parts[at:at + 2] = ["".join(merged)]


def read_model(model_file: str) -> PieceTables:
    """Read a BPE model that keeps texts as they are and falls back to bytes."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    rule = proto.normalizer_spec
    pieces, kinds = [p.piece for p in proto.pieces], [p.type for p in proto.pieces]
    if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or rule.precompiled_charsmap
            or rule.remove_extra_whitespaces or not rule.escape_whitespaces
            or proto.trainer_spec.treat_whitespace_as_suffix
            or USER_DEFINED in kinds or kinds.count(BYTE) != 256):
        raise ValueError("only BPE models with byte fallback that keep texts as they are")
    ids = {p: i for i, p in enumerate(pieces) if kinds[i] in (NORMAL, UNUSED)}
    scores = {p: proto.pieces[i].score for p, i in ids.items()}
    halves = {}
    for piece in ids:
        parts, last = _merge(piece, scores)
        if len(piece) > 1 and len(parts) == 1:
            halves[piece] = last
            if any(len(x) > 1 and scores[x] < scores[piece] for x in last):
                raise ValueError("a piece must not score higher than its parts")
    return PieceTables(pieces, kinds, ids, scores, halves,
                       {p[:i] for p in ids for i in range(1, len(p) + 1)},
                       SPACE if rule.add_dummy_prefix else "")


class PieceCodec:
    """Encodes and decodes with the tables of a model.

    A sequence of pieces is what merging by score gives exactly if each two neighbours, merged on
    their own, stay these two pieces. So the search runs over text positions with that test as
    the cost of a transition, and each position has one best last piece. No piece is longer than
    ``longest`` characters: only that many positions are live, and once the paths back from all
    of them meet at one boundary, the ids before it are final and leave the window.
    """

    def __init__(self, tables: PieceTables):
        self.pieces, self.kinds, self.ids = tables.pieces, tables.kinds, tables.ids
        self.scores, self.halves, self.starts = tables.scores, tables.halves, tables.starts
        self.prefix = tables.prefix
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if self.kinds[i] == BYTE}
        self.byte_values = {i: bytes([b]) for b, i in self.bytes.items()}
        # What each id reads as: null for single bytes, nothing for marks such as the end of text.
        self.plain = [None if k == BYTE else "" if k == CONTROL else p.replace(SPACE, " ")
                      for p, k in zip(self.pieces, self.kinds)]
        self.packed = {p: np.int32(i).tobytes() for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.words = next(words for words in map(re.compile, WORDS)
                          if all(words.match(p).end() == len(p) for p in self.ids))
        self.reach: dict[str, int] = {}  # the longest piece for each stem
        for p in self.ids:
            self.reach[p[:STEM]] = max(len(p), self.reach.get(p[:STEM], 0))
        self._after: dict[str, dict[str, int]] = {}
        self._n_pairs = 0
        self._known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}

    def stays(self, left: str, right: str) -> bool:
        """Do two neighbouring pieces stay apart and whole? ``left`` is empty at the start.

        Their merges are undone, latest first. The two parts that then touch would have merged
        with each other if that scores higher than the merge just undone, which took one of
        them; of equal scores the left one goes first.
        """
        if len(right) > 1 and right not in self.halves:
            return False
        scores, limit, limit_is_right = self.scores, -np.inf, True
        while left:
            across = scores.get(left + right)
            if across is not None and (across > limit or across == limit and limit_is_right):
                return False
            undo_left, undo_right = len(left) > 1, len(right) > 1
            if not undo_left and not undo_right:
                return True
            limit_is_right = undo_right and (not undo_left or scores[right] <= scores[left])
            if limit_is_right:
                limit, right = scores[right], self.halves[right][0]
            else:
                limit, left = scores[left], self.halves[left][1]
        return True

    def _meeting(self, left: str, part: str) -> int:
        """May ``part`` follow the piece ``left`` (FITS), and may a longer part (LONGER)?"""
        if self._n_pairs >= KNOWN_PAIRS:
            self._after.clear()
            self._n_pairs = 0
        self._n_pairs += 1
        fits = (part in self.ids or len(part) == 1) and self.stays(left, part)
        found = FITS * fits + LONGER * (part in self.starts)
        self._after.setdefault(left, {})[part] = found
        return found

    def split(self, text: str) -> Iterator[str]:
        """The pieces of ``text`` in order, each given out as soon as it is final."""
        longest, size, first = self.longest, len(text), 0
        # The best last piece of the text up to each position, from position ``first`` on.
        last = ["", *[None] * min(size, 5 * longest)]
        for start in range(size):
            left = last[start - first]
            after = self._after.get(left, {})
            for end in range(start + 1, size + 1):
                part = text[start:end]
                found = after.get(part)
                if found is None:
                    found = self._meeting(left, part)
                if found & FITS and last[end - first] is None:
                    last[end - first] = part
                if found < LONGER:
                    break
            if start - first == 4 * longest - 1:
                live = {i for i in range(start + 1 - first, len(last)) if last[i] is not None}
                while len(live) > 1:
                    top = max(live)
                    live.remove(top)
                    live.add(top - len(last[top]))
                meet = live.pop()
                yield from self._path(last, meet)
                first += meet
                del last[:meet]
                last += [None] * meet
        yield from self._path(last, size - first)

    def split_short(self, word: str) -> list[str]:
        """The same pieces for a word that fits into the window, visiting fewer positions.

        A position has one best last piece, so any path of pieces that stay apart and reaches the
        end is the best one. Longer pieces are followed first, and a path that gets stuck is taken
        back by one piece.
        """
        ids, known, size, reach = self.ids, self._after, len(word), self.reach.get
        path, ends = [""], [0]
        start, end = 0, min(size, reach(word[:STEM], STEM - 1))
        while start < size:
            left = path[-1]
            after = known.get(left) or {}
            while end > start:
                part = word[start:end]
                if part in ids or end == start + 1:
                    found = after.get(part)
                    if found is None:
                        found = self._meeting(left, part)
                    if found & FITS:
                        break
                end -= 1
            if end > start:
                path.append(part)
                ends.append(end)
                start, end = end, min(size, end + reach(word[end:end + STEM], STEM - 1))
            else:
                path.pop()
                end = ends.pop() - 1
                start = ends[-1]
        return path[1:]

    @staticmethod
    def _path(last: list[str | None], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _byte_ids(self, character: str) -> bytes:
        return np.array([self.bytes[b] for b in character.encode()], np.int32).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Token ids of a word as packed 32-bit numbers, remembered if the word is short."""
        packed, known = self._known_before.get(word), self.packed
        short = len(word) <= KNOWN_CHARS
        if packed is None:
            packed = b"".join([known.get(piece) or self._byte_ids(piece) for piece in (
                self.split_short(word) if short else self.split(word))])
        if short:
            self._known[word] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; none for null or empty texts. No begin or end token is added."""
        if not text:
            return np.empty(0, np.int32)
        if len(self._known) >= KNOWN_WORDS:
            self._known_before, self._known = self._known, {}
        get, new = self._known.get, self._word_ids
        words = self.words.findall(self.prefix + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([get(w) or new(w) for w in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids. It equals the encoded text, but a written-out ``▁`` comes
        back as a space, which pieces cannot tell from it."""
        plain = self.plain
        try:
            text = "".join([plain[i] for i in ids.tolist()])
        except TypeError:  # bytes stand for characters without a piece of their own
            text = b"".join([self.byte_values[i] if plain[i] is None else plain[i].encode()
                             for i in ids.tolist()]).decode("utf-8", "replace")
        return text[len(self.prefix):]


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text",
                  ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text, as the model's own library gives them.

    Null and empty texts have no ids. Other columns and repeated rows stay as they are; a column
    that already bears the name of the ids is replaced.
    """
    job = uuid.uuid4().hex
    tables = docs.sparkSession.sparkContext.broadcast(vars(read_model(model_file)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tasks of a job share the words that they have met.
        codec = kept_between_tasks(job, lambda: PieceCodec(PieceTables(**tables.value)))
        for batch in text_slices(batches, text_col, 4 << 20):
            found = [codec.encode(text) for text in batch.column(text_col).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield batch.append_column(ids_col, ids)

    rest = docs.drop(ids_col)
    schema = rest.withColumn(ids_col, F.array(F.lit(0))).schema
    return rest.mapInArrow(encoded, schema)


def decode_pieces(rows: DataFrame, model_file: str, ids_col: str = "token_ids",
                  text_col: str = "text") -> DataFrame:
    """Add the texts of token ids; null ids give a null text. A column that already bears the
    name of the text is replaced."""
    tables = rows.sparkSession.sparkContext.broadcast(vars(read_model(model_file)))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(PieceTables(**tables.value))
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                lists = some.column(ids_col)
                ids = lists.values.to_numpy(zero_copy_only=False)
                ends = lists.offsets.to_pylist()
                texts = [codec.decode(ids[a:b]) if valid else None for a, b, valid in zip(
                    ends[:-1], ends[1:], lists.is_valid().to_pylist())]
                yield some.append_column(text_col, pa.array(texts, pa.string()))

    rest = rows.drop(text_col)
    return rest.mapInArrow(decoded, rest.withColumn(text_col, F.lit("")).schema)


def piece_model(tokenizer_dir: str | None = None) -> str:
    """Path of the BPE model in a folder of tokenizers, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, their number, and the text that they decode to."""
    model = piece_model(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    encoded = encode_pieces(docs, model).drop("text").withColumn("n_tokens", F.size("token_ids"))
    return decode_pieces(encoded, model)
