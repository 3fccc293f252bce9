"""Lexicon- and regex-based labeling functions that provide weak labels for toxicity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import find_matching_indices, lengths_to_row_indices
from farehouse.llm.words import WordIndex, mix64

# Common abusive terms, by category.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass fool idiot idiots imbecile moron morons stupid",
    "contempt": "clown coward freak jerk loser losers pathetic scumbag useless worthless",
    "disgust": "disgusting filth filthy garbage parasite repulsive scum trash vermin vile",
    "profanity": "asshole bastard bitch bullshit crap fuck fucker fucking prick shit",
    "hostility": "despise hate hateful lynch murder slaughter strangle",
    "other_languages": "abruti arschloch connard cabrón dummkopf estúpido gilipollas idiota "
    "imbécil imbécile merde mierda salaud scheiße trottel vollidiot",
}

# Phrases and writing styles associated with abuse, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:total|utter))\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy) (?:you|yourself)|drop dead|hope you die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "shouting": r"[A-Z]{3,}!!",
}

# Stems are prefixes of longer words, with these byte lengths. They match unseen word forms.
_STEM_BYTES = (4, 5, 6, 7)
_WORDS_PER_REQUIRED_HIT = 500
# UTF-8 prefix and byte length of the characters treated as word delimiters: Latin-1 symbols,
# general punctuation and symbols, East Asian punctuation, and emoji.
_UTF8_SYMBOL_PREFIXES = {b"\xc2": 2, b"\xe2": 3, b"\xe3\x80": 3, b"\xf0\x9f": 4}


def meets_frequency_threshold(
    hits: np.ndarray, word_counts: np.ndarray, is_stem: np.ndarray | bool
) -> np.ndarray:
    """Return whether terms occur often enough for the length of their text.

    A stem is weaker evidence than a word, so it must occur at least twice.
    """
    return (hits > is_stem) & (hits * _WORDS_PER_REQUIRED_HIT >= word_counts)


class TermFingerprints:
    """Fingerprints of the lowercased words and stems in a batch. The low bit is set for stems."""

    def __init__(self, texts: pa.Array):
        words = WordIndex(pc.utf8_lower(texts), _is_letter_or_digit)
        row_idx = lengths_to_row_indices(words.counts)
        lengths = words.ends - words.starts
        fingerprint_chunks = [words.fingerprints() & ~np.uint64(1)]
        row_chunks = [row_idx]
        for stem_length in _STEM_BYTES:
            long_word_idx = np.flatnonzero(lengths > stem_length)
            fingerprint_chunks.append(
                mix64(words.bytes_at(words.starts[long_word_idx], stem_length))
                | np.uint64(1)
            )
            row_chunks.append(row_idx[long_word_idx])
        self.prints = np.concatenate(fingerprint_chunks)
        self.row = np.concatenate(row_chunks)
        self.word_counts = words.counts

    def among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and term index of each match against the sorted `vocabulary`."""
        matches, term_idx = find_matching_indices(vocabulary, self.prints)
        return self.row[matches], term_idx


@dataclass(frozen=True)
class LabelingFunctions:
    """Labeling functions: named lexicons of term fingerprints, followed by the `PATTERNS`."""

    lexicons: dict[str, np.ndarray]

    @classmethod
    def built_in(cls, mined_lexicons: dict[str, np.ndarray]) -> LabelingFunctions:
        """Create labeling functions from the built-in `LEXICONS`, followed by `mined_lexicons`."""
        builtin_lexicons = {
            name: TermFingerprints(pa.array([words])).prints
            for name, words in LEXICONS.items()
        }
        return cls(
            {name: terms[terms & 1 == 0] for name, terms in builtin_lexicons.items()}
            | mined_lexicons
        )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *PATTERNS]

    @property
    def terms(self) -> np.ndarray:
        return np.unique(np.concatenate(list(self.lexicons.values())))

    def vote(self, texts: pa.Array, terms: TermFingerprints) -> np.ndarray:
        """Return a boolean matrix of which labeling functions fire on each text."""
        vocabulary = self.terms
        row_idx, term_idx = terms.among(vocabulary)
        votes = []
        for lexicon in self.lexicons.values():
            hits = np.bincount(
                row_idx[np.isin(vocabulary, lexicon)[term_idx]], minlength=len(texts)
            )
            votes.append(
                meets_frequency_threshold(hits, terms.word_counts, (lexicon & 1).any())
            )
        return np.column_stack((*votes, match_patterns(texts)))


def match_patterns(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix of which `PATTERNS` match each text."""
    masks = (pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values())
    return np.column_stack([mask.to_numpy(zero_copy_only=False) for mask in masks])


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the alphanumeric bytes in lowercased UTF-8.

    Non-ASCII characters count as letters unless they match `_UTF8_SYMBOL_PREFIXES`.
    """
    is_alnum = (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    for prefix, length in _UTF8_SYMBOL_PREFIXES.items():
        starts = multibyte_starts
        for offset, byte in enumerate(prefix):
            starts = starts[data[starts + offset] == byte]
        is_alnum[starts[:, None] + np.arange(length)] = False
    return is_alnum
