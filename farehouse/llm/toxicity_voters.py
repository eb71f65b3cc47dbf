"""Cheap, noisy labeling functions that either vote on a document's toxicity or abstain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.batches import RaggedArray
from farehouse.llm.words import split_at_punctuation

TOXIC, CLEAN = 1, 0
# Use several prefix lengths because root length varies across words and languages.
STEM_LENGTHS = (3, 5, 7)
STEM_MARKER = "*"


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix plus ``STEM_MARKER``, or null for words shorter than ``length``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), STEM_MARKER, ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


class Terms:
    """A batch of lowercased texts, tokenized into words and stems such as "insul*"."""

    def __init__(self, texts: pa.Array):
        self.lowered = pc.utf8_lower(texts)
        words, self._texts = split_at_punctuation(self.lowered)
        stems = pa.concat_arrays(
            [_extract_stems(words, n) for n in STEM_LENGTHS]
        ).dictionary_encode()
        self.lengths = self._texts.lengths
        self.vocabulary = pa.concat_arrays([words, stems.dictionary])
        stem_ids = pc.add(stems.indices, len(words)).fill_null(-1).to_numpy()
        # One column per word: its vocabulary index, then those of its stems (-1 if absent).
        self._terms_of = np.vstack(
            [np.arange(len(words)), *np.split(stem_ids, len(STEM_LENGTHS))]
        )

    def occurrences(self, lexicon: pa.Array) -> RaggedArray:
        """Return each text's matching words, each as the index of its first match in ``lexicon``."""
        sentinel = len(lexicon)
        indices = pc.index_in(self.vocabulary, lexicon).fill_null(sentinel).to_numpy()
        first_match = np.append(indices, sentinel)[self._terms_of].min(axis=0)
        return self._texts.where((first_match < sentinel)[self._texts.values]).mapped(
            first_match
        )

    def variety(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, term index and distinct word count for each (text, term) pair."""
        words = self._texts.distinct()
        vocab_size = max(len(self.vocabulary), 1)
        term_ids = self._terms_of[:, words.values]
        pairs, counts = np.unique(
            (words.owners() * vocab_size + term_ids)[term_ids >= 0], return_counts=True
        )
        return *np.divmod(pairs, vocab_size), counts


@dataclass(frozen=True)
class LexiconVoter:
    """Votes if term matches reach both a count of ``least_hits`` and a density of ``least_share``."""

    name: str
    terms: tuple[str, ...]
    least_hits: int = 1
    least_share: float = 0.0
    side: int = TOXIC

    def fires(self, texts: Terms) -> np.ndarray:
        hits = texts.occurrences(pa.array(self.terms, pa.string())).lengths
        return hits >= np.maximum(self.least_hits, self.least_share * texts.lengths)


@dataclass(frozen=True)
class RegexVoter:
    """Votes if an RE2 pattern is found in the lowercased text."""

    name: str
    pattern: str
    side: int = TOXIC

    def fires(self, texts: Terms) -> np.ndarray:
        return pc.match_substring_regex(texts.lowered, self.pattern).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | RegexVoter

# Lexicons of common abusive terms, by category, and of courtesy terms.
_INSULTS = "clown cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons".split()
_CONTEMPT_TERMS = (
    "brainless disgusting dumb pathetic repulsive stupid ugly vile worthless".split()
)
_DEHUMANISING_TERMS = "filth garbage parasites rats scum subhuman trash vermin".split()
_PROFANITY = "asshole bastard bitch bullshit crap dickhead fuck fucking shit".split()
_NON_ENGLISH_ABUSE_TERMS = (
    "abschaum arschloch dummkopf scheiße abruti connard crétin salaud "
    "cabrón estúpido gilipollas idiota imbécil"
).split()
_COURTESY_TERMS = (
    "appreciate grateful kindly please regards sincerely thank thanks welcome".split()
)
_ABUSE_TERMS = (
    *_INSULTS,
    *_CONTEMPT_TERMS,
    *_DEHUMANISING_TERMS,
    *_PROFANITY,
    *_NON_ENGLISH_ABUSE_TERMS,
)
_MIN_TERM_DENSITY = 0.004

BUILT_IN_VOTERS = (
    LexiconVoter("insult", tuple(_INSULTS)),
    LexiconVoter("contempt", tuple(_CONTEMPT_TERMS)),
    LexiconVoter("dehumanising", tuple(_DEHUMANISING_TERMS)),
    LexiconVoter("profanity", tuple(_PROFANITY)),
    LexiconVoter("abuse in other languages", tuple(_NON_ENGLISH_ABUSE_TERMS)),
    LexiconVoter("dense abuse", _ABUSE_TERMS, least_share=_MIN_TERM_DENSITY),
    RegexVoter(
        "attack",
        rf"\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:{'|'.join(_ABUSE_TERMS)})",
    ),
    RegexVoter(
        "threat",
        r"\b(?:kill yourself|(?:will|i'll|gonna) (?:kill|hurt) you|hope you die)\b",
    ),
    RegexVoter("silencing", r"\b(?:shut up|go to hell|nobody likes you)\b"),
    RegexVoter(
        "masked abuse",
        r"\b(?:f[*#@]+(?:ck|k)|sh[*#!1]t|b[*#!1]tch|[i1]d[i1]0t|st[*#]+pid)",
    ),
    LexiconVoter("courtesy", tuple(_COURTESY_TERMS), least_hits=2, side=CLEAN),
)


def get_toxic_terms(voters: Sequence[Voter]) -> frozenset[str]:
    """Return the terms of all lexicon voters that vote ``TOXIC``."""
    lexicons = [
        voter
        for voter in voters
        if isinstance(voter, LexiconVoter) and voter.side == TOXIC
    ]
    return frozenset(term for lexicon in lexicons for term in lexicon.terms)


def build_mined_voters(
    terms: Sequence[str], base_voters: Sequence[Voter]
) -> list[LexiconVoter]:
    """Build voters from terms mined from labeled toxic documents, alone and with base lexicons."""
    words = tuple(term for term in terms if not term.endswith(STEM_MARKER))
    stems = tuple(term for term in terms if term.endswith(STEM_MARKER))
    all_terms = tuple(sorted(get_toxic_terms(base_voters).union(terms)))
    return [
        LexiconVoter("mined word", words),
        LexiconVoter(
            "repeated mined stem", stems, least_hits=2, least_share=_MIN_TERM_DENSITY
        ),
        LexiconVoter(
            "dense terms of any lexicon", all_terms, least_share=2 * _MIN_TERM_DENSITY
        ),
        LexiconVoter(
            "repeated terms of any lexicon",
            all_terms,
            least_hits=3,
            least_share=_MIN_TERM_DENSITY,
        ),
    ]
