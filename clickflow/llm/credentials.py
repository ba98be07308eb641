"""Finding secrets in texts.

Fixed patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal keys. Values in a wider credential context (``pwd=``,
``passphrase:``, quoted values with any characters) count when they would be
hard to guess: the cheapest way to build the value from common words, dates,
repeats, keyboard walks and brute-forced characters must take at least
10 ** :data:`HARD` guesses. Words rank by how many there are in the corpus
itself, after a short list of those that passwords are made of.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.scan import Span, find_spans
from clickflow.session import work_path

PATTERNED = ("assign", "access", "hex")
KINDS = (*PATTERNED, "credential")

HARD = 9.0

# Common parts of passwords, the most common first.
WORDS = (
    "password pass admin love secret welcome login master test user hello dragon monkey summer winter spring "
    "autumn football baseball princess sunshine shadow superman batman michael daniel jordan charlie thomas "
    "george hunter ranger buster soccer hockey killer pepper ginger cookie banana orange purple yellow silver "
    "golden diamond flower freedom whatever trust letmein access changeme default example sample demo guest root "
    "token key api value string none null true false your my the name here server database service public private"
).split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
# Most words of the corpus that are ranked, and their letters.
MAX_WORDS, LETTERS = 50_000, (4, 16)

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# A quoted value goes up to its closing quote on the same line. It is only looked at, so that the search goes on
# inside it: a quote that was never closed must not hide the next value.
_CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private)[_ -]?key|credentials?)"""
    r"""["']?[ \t]{0,4}[:=][ \t]{0,4}"""
    r"""(?:(?="([^"\\\r\n]*+(?:\\[^\r\n][^"\\\r\n]*+)*+)")|(?='([^'\\\r\n]*+(?:\\[^\r\n][^'\\\r\n]*+)*+)')"""
    r"""|["']?([^\s"'<>|,;]{6,}))""",
    re.ASCII,
)
_DATES = tuple(
    re.compile(f"(?=({pattern}))")
    for pattern in (
        "(?:19|20)[0-9]{2}",
        "(?:19|20)[0-9]{2}[-/.]?[01][0-9][-/.]?[0-3][0-9]",
        "[0-3][0-9][-/.]?[01][0-9][-/.]?(?:19|20)[0-9]{2}",
    )
)
_PLAIN = str.maketrans("@430157$!", "aaeoistsi")
_WORD = re.compile(r"[^\W\d_]{%d,%d}" % LETTERS)
# log10 of the characters to try, by kind of character; of what starting another part costs; and of the tries for a
# date, and for a repeat or keyboard walk (its start, direction and length).
_BRUTE = {"digit": 1.0, "lower": math.log10(26), "upper": math.log10(26), "other": 1.5}
_PART, _SOME_DATE, _SOME_RUN = 0.3, math.log10(365 * 60), 3.0


def _key_steps() -> dict[tuple[str, str], frozenset[str]]:
    """The directions in which one character follows another: along a row of keys, down a column, or in the alphabet."""
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    columns = ["".join(row[k] for row in KEY_ROWS if k < len(row)) for k in range(10)]
    steps: dict[tuple[str, str], set[str]] = {}
    for way, lines in (("row", KEY_ROWS), ("column", columns), ("alphabet", [alphabet])):
        for line in lines:
            for a, b in zip(line, line[1:]):
                steps.setdefault((a, b), set()).add(way)
                steps.setdefault((b, a), set()).add(f"{way} back")
    return {pair: frozenset(ways) for pair, ways in steps.items()}


_STEPS = _key_steps()


def _character_cost(c: str) -> float:
    return _BRUTE["digit" if c.isdigit() else "lower" if c.islower() else "upper" if c.isupper() else "other"]


class Guesser:
    """Says how many guesses a value takes, given common words, the most common first."""

    def __init__(self, words: Iterable[str] = ()):
        self.rank = {word: rank for rank, word in enumerate(dict.fromkeys([*WORDS, *words]), 1)}
        self.longest = max(map(len, self.rank))

    def __call__(self, value: str) -> float:
        """log10 of the guesses that find ``value``, by its cheapest segmentation.

        Dynamic programming over end positions: the best cost of a prefix is
        that of a shorter prefix plus one more part. A part is a common word
        (its rank, twice that if case or look-alike letters are changed), a
        date, a repeat or straight keyboard walk of three characters or more,
        or one brute-forced character. The work is linear in the length.
        """
        low, n = value.lower(), len(value)
        if len(low) != n:  # a letter whose lower case is longer
            low = value
        plain = low.translate(_PLAIN)
        best = [0.0] + [math.inf] * n
        dates: dict[int, list[int]] = {}
        for m in (m for pattern in _DATES for m in pattern.finditer(value)):
            dates.setdefault(m.end(1), []).append(m.start(1))
        # Where the repeat and the walk that reach the present end begin, and the cheapest start of each so far.
        repeat = walk = 0
        from_repeat = from_walk = math.inf
        ways: frozenset[str] = frozenset()
        for end in range(1, n + 1):
            i = end - 1
            if i:
                if low[i] != low[i - 1]:
                    repeat, from_repeat = i, math.inf
                step = _STEPS.get((low[i - 1], low[i]), frozenset())
                if not (ways := ways & step if i - walk > 1 else step):
                    walk, from_walk, ways = i - 1 if step else i, math.inf, step
            start = end - 3
            if start >= repeat:
                from_repeat = min(from_repeat, best[start])
            if start >= walk:
                from_walk = min(from_walk, best[start])
            cost = min(best[i] + _character_cost(value[i]), min(from_repeat, from_walk) + _SOME_RUN + _PART)
            for start in dates.get(end, ()):
                cost = min(cost, best[start] + _SOME_DATE + _PART)
            for start in range(max(0, end - self.longest), end - 2):
                rank = self.rank.get(low[start:end]) or self.rank.get(plain[start:end])
                if rank:
                    changed = value[start:end] not in self.rank
                    cost = min(cost, best[start] + math.log10(2 * rank * (1 + changed)) + _PART)
            best[end] = cost
        return best[n]


guesses = Guesser()


def _found(text: str, guesses: Callable[[str], float]) -> Iterator[Span]:
    assigned = []
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 8:
            assigned.append(m.span())
            yield "assign", *m.span(), guesses(m[1])
    for kind, pattern, least in (("access", _ACCESS, 16), ("hex", _HEX, 32)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                yield kind, *m.span(), guesses(m[0])
    starts, reach = [start for start, _ in assigned], 0
    for m in _CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        before = bisect_right(starts, start)
        # Unless an assignment or another value that was found covers all of it.
        covered = max(reach, assigned[before - 1][1] if before else 0)
        if covered < end and (score := guesses(m[m.lastindex])) >= HARD:
            reach = end
            yield "credential", start, end, score


def secrets_in(text: str, guesses: Callable[[str], float] = guesses) -> list[Span]:
    """Every secret of ``text`` with log10 of its guesses as score, by start and then in the order of :data:`KINDS`."""
    found = ((k, a, b, round(s, 2)) for k, a, b, s in _found(text, guesses))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def frequent_words(documents: DataFrame, text_col: str = "text", most: int = MAX_WORDS) -> list[str]:
    """The most frequent words of all texts in lower case, by falling count, equal counts in alphabetical order.

    There are at most ``most``. Words are taken by levels of their count, each
    about a twentieth above the next; the first level that doesn't fit is left
    out, so the driver sees no more than that many words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(word for text in batch.column(0) for word in _WORD.findall((text.as_py() or "").lower()))
            columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    counts = documents.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts.write.parquet(path := work_path(documents.sparkSession, "words"))
    counts = documents.sparkSession.read.parquet(path).withColumn("level", F.floor(16 * F.log2("n")))
    least, size = math.inf, 0
    for level, words in sorted(counts.groupBy("level").count().collect(), reverse=True):
        if (size := size + words) > most:
            break
        least = level
    if not math.isfinite(least):
        return []
    return [r.word for r in sorted(counts.where(F.col("level") >= least).collect(), key=lambda r: (-r.n, r.word))]


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end, score) of every row; see :func:`clickflow.llm.scan.find_spans`."""
    # No more than MAX_WORDS words go to the tasks.
    known = documents.sparkSession.sparkContext.broadcast(Guesser(frequent_words(documents, text_col)))
    return find_spans(documents, lambda text: secrets_in(text, known.value), id_col, text_col)
