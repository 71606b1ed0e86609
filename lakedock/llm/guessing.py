"""Password strength estimation by number of guesses, based on zxcvbn (Wheeler, USENIX Security 2016).

A password is modeled as a sequence of dictionary words, dates, repeats, keyboard walks and brute-force segments. Costs
are in bits (log2 of the number of guesses), so they are additive and the minimum-cost segmentation is a shortest path.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Common passwords and placeholders, most likely first. These rank ahead of all other dictionary words.
COMMON_PASSWORDS = """
    password 123456 qwerty admin secret changeme example test default null none true false token key your my
    letmein welcome login root user guest master hello iloveyou abc123 monkey dragon football baseball sunshine
    princess shadow superman trustno1 love spring summer autumn winter redacted placeholder dummy sample here
""".split()
# US keyboard rows as (unshifted, shifted). Each row is offset half a key to the right of the one above.
KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
# Maps leetspeak characters back to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("@4310$57", "aaeiosst")

# Each segment after the first adds the cost of choosing among the five pattern types.
SEGMENT_PENALTY_BITS = math.log2(5)
_YEAR_COUNT = 150
_KEY_POSITIONS = {
    key: (row, 2 * column + row, bool(shift))
    for row, layers in enumerate(KEYBOARD)
    for shift, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
_DIRECTIONS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
_REPEAT_PATTERNS = (
    re.compile(r"(.{1,32}?)\1++", re.DOTALL),
    re.compile(r"(.{1,32})\1++", re.DOTALL),
)
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19\d\d|20[0-4]\d)"
_DATE = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1(?:{_YEAR}|\d\d)"
    rf"|{_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|\d\d)"
    rf"|{_YEAR}([-./_]?){_MONTH}\3{_DAY}",
    re.ASCII,
)
_YEAR_ONLY = re.compile(_YEAR, re.ASCII)
_DATE_LIKE = re.compile(r"(?=(\d[-./_\d]{3,9}))", re.ASCII)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class PasswordStrengthEstimator:
    """Estimates guessing cost using a ranked dictionary: common passwords first, then ``words`` in frequency order."""

    def __init__(self, words: Iterable[str] = ()):
        ranked = dict.fromkeys(chain(COMMON_PASSWORDS, words))
        self._word_bits = {word: math.log2(rank) for rank, word in enumerate(ranked, 1)}
        self._prefixes = {
            word[:length] for word in ranked for length in range(1, len(word) + 1)
        }

    def cheapest(self, password: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost in bits and its segmentation, in time linear in the password length."""
        segments_by_end = defaultdict(list)
        for segment in self.pieces(password):
            segments_by_end[segment.end].append(segment)

        cost = [-SEGMENT_PENALTY_BITS]
        backpointers = [None]
        brute_force = Segment("brute", 0, 0, 0.0)
        for end, character in enumerate(password, 1):
            # The best brute-force segment ending here either extends the previous one or starts at this character.
            if cost[end - 1] < cost[brute_force.start] + brute_force.bits:
                brute_force = Segment("brute", end - 1, end - 1, 0.0)
            brute_force = Segment(
                "brute",
                brute_force.start,
                end,
                brute_force.bits + brute_force_bits(character),
            )
            best = min(
                (*segments_by_end.pop(end, ()), brute_force),
                key=lambda s: cost[s.start] + s.bits,
            )
            cost.append(cost[best.start] + SEGMENT_PENALTY_BITS + best.bits)
            backpointers.append(best)

        segments, segment = [], backpointers[-1]
        while segment:
            segments.append(segment)
            segment = backpointers[segment.start]
        return max(cost[-1], 0.0), segments[::-1]

    def pieces(self, password: str) -> Iterator[Segment]:
        """Return all dictionary, date, repeat and keyboard-walk matches in the password."""
        return chain(
            self._words(password),
            _match_dates(password),
            self._repeats(password),
            _match_keyboard_walks(password),
        )

    def _words(self, password: str) -> Iterator[Segment]:
        lower = "".join(character.lower()[0] for character in password)
        for variant in dict.fromkeys((lower, lower.translate(LEET_SUBSTITUTIONS))):
            for start in range(len(password)):
                end = start + 1
                while (
                    end <= len(password)
                    and (word := variant[start:end]) in self._prefixes
                ):
                    if word in self._word_bits:
                        num_subs = sum(
                            decoded != original
                            for decoded, original in zip(word, lower[start:end])
                        )
                        yield Segment(
                            "word",
                            start,
                            end,
                            self._word_bits[word]
                            + num_subs
                            + _case_bits(password[start:end]),
                        )
                    end += 1

    def _repeats(self, password: str) -> Iterator[Segment]:
        for match in chain.from_iterable(
            pattern.finditer(password) for pattern in _REPEAT_PATTERNS
        ):
            unit_bits, _ = self.cheapest(match[1])
            yield Segment(
                "repeat",
                *match.span(),
                unit_bits + math.log2(len(match[0]) // len(match[1])),
            )


def brute_force_bits(character: str) -> float:
    """Return the cost in bits of brute-forcing the character's class: digits, single-case letters or symbols."""
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _case_bits(word: str) -> float:
    num_uppercase = sum(map(str.isupper, word))
    return (
        1.0
        if word.isupper() or word.istitle()
        else math.log2(math.comb(len(word), num_uppercase))
    )


def _match_dates(password: str) -> Iterator[Segment]:
    for match in _DATE_LIKE.finditer(password):
        start, max_end = match.span(1)
        for end in range(start + 4, max_end + 1):
            if _YEAR_ONLY.fullmatch(password, start, end):
                yield Segment("date", start, end, math.log2(_YEAR_COUNT))
            elif _DATE.fullmatch(password, start, end):
                yield Segment(
                    "date",
                    start,
                    end,
                    math.log2(
                        366 * _YEAR_COUNT * (1 if password[start:end].isdigit() else 4)
                    ),
                )


def _match_keyboard_walks(password: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by starting key, length, turns and Shift changes."""
    keys = [_KEY_POSITIONS.get(character) for character in password]
    start, direction, transition_bits = 0, None, 0.0
    for end, (key, next_key) in enumerate(zip(keys, [*keys[1:], None]), 1):
        step = key and next_key and (next_key[0] - key[0], next_key[1] - key[1])
        if step in _DIRECTIONS:
            transition_bits += (step != direction) * math.log2(len(_DIRECTIONS)) + (
                key[2] != next_key[2]
            )
            direction = step
            continue
        if end - start >= 3:
            yield Segment(
                "walk",
                start,
                end,
                math.log2(len(_KEY_POSITIONS) * (end - start)) + transition_bits,
            )
        start, direction, transition_bits = end, None, 0.0
