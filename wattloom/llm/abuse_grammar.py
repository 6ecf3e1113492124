"""Pattern grammar for abuse detection: a lexicon tags each word's role, and five composed transducers score clauses.

"You are an idiot" is a targeted insult, "you are not an idiot" a negated one, and "she called me an idiot" a
reported one. "Kill" is a threat only when followed by a person, so "kill the process" does not match.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.arrays import Words, lengths_to_offsets, concat_ranges
from wattloom.llm.transducers import Arc, ArcTable, Transducer

# Words by role, in English, German, French and Spanish. More insults and stems are learned from labelled documents.
SEED_INSULTS = """
    arsehole asshole bastard bitch clown cretin dickhead dimwit disgusting dumb dumbass fool fucker halfwit idiot
    idiotic idiots imbecile jackass jerk loser losers lowlife moron moronic morons motherfucker pathetic prick scum
    scumbag shithead slut stupid trash twat vermin wanker whore worthless
    abschaum arschloch dummkopf hurensohn schlampe trottel vollidiot wichser
    abruti connard connasse crétin enfoiré imbécile ordure salaud salope
    cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo
""".split()
ROLE_WORDS = {
    "threat": "behead hurt kill lynch murder shoot slaughter stab strangle torture töte erschieße tuer égorger matar",
    "target": "you you're your yourself u ur him her du dich dir euch tu toi vous usted eres",
    "intent": "will i'll we'll gonna shall should werde vais voy",
    "negator": "not never nobody isn't aren't ain't wasn't don't doesn't didn't won't wouldn't kein keine nicht nie"
    " pas jamais no nunca",
    "reporter": "said says called calls claimed wrote shouted told quoted sagte nannte dit traité dijo llamó",
    "quote": '" “ ” „ « »',
    "end": ". ! ? ; 。 ！ ？",
}
ROLES = ("word", "insult", *ROLE_WORDS)
STEM_LENGTHS = (4, 5, 6, 7)

# Scope in words: forwards from a negator, forwards from a target, and backwards from a target.
NEGATION_REACH = 3
TARGET_REACH = 4
TARGET_REACH_BACK = 2

# Path feature weights before training on labels. ``doubt`` is the lexicon's uncertainty about the matched insults.
PRIOR_WEIGHTS = {
    "insult": 1.0,
    "threat": 1.0,
    "aimed": 1.5,
    "intended": 1.5,
    "negated": -0.9,
    "reported": -0.8,
    "doubt": -1.0,
}
FEATURES = tuple(PRIOR_WEIGHTS)


class Symbol(NamedTuple):
    """A word's role. ``is_disowned`` is set if the word is negated or occurs in quoted or reported speech."""

    role: str
    is_disowned: bool = False


def _apply_discount(symbol: Symbol, applies: bool, feature: str) -> tuple[Symbol, dict]:
    """Flag a negated or reported insult or threat. An insult is discounted once; a threat no longer matches."""
    if not applies or symbol.is_disowned or symbol.role not in ("insult", "threat"):
        return symbol, {}
    return Symbol(symbol.role, True), {feature: symbol.role == "insult"}


def _reported_speech_transition(voice: str, symbol: Symbol) -> Arc:
    if symbol.role == "quote":
        voice = "own" if voice == "quoted" else "quoted"
    elif symbol.role == "end":
        voice = "own"
    elif symbol.role == "reporter" and voice == "own":
        voice = "reported"
    return voice, *_apply_discount(symbol, voice != "own", "reported")


def _update_remaining_scope(
    left: int, symbol: Symbol, opens_scope: bool, scope_size: int
) -> int:
    return (
        scope_size if opens_scope else 0 if symbol.role == "end" else max(left - 1, 0)
    )


def _negation_transition(left: int, symbol: Symbol) -> Arc:
    return _update_remaining_scope(
        left, symbol, symbol.role == "negator", NEGATION_REACH
    ), *_apply_discount(symbol, left > 0, "negated")


def _target_transition(state: tuple[str, int], symbol: Symbol) -> Arc:
    """Match a target with an insult on either side. A target shortly after a threat verb is tagged as a victim."""
    pending_role, left = state
    role = "word" if symbol.is_disowned else symbol.role
    if {pending_role, role} == {"target", "insult"}:
        return ("", 0), symbol, {"aimed": 1}
    if (pending_role, role) == ("threat", "target"):
        return ("", 0), Symbol("victim"), {"aimed": 1}
    opens_scope = role in ("target", "insult", "threat")
    left = _update_remaining_scope(
        left,
        symbol,
        opens_scope,
        TARGET_REACH if role == "target" else TARGET_REACH_BACK,
    )
    return (role if opens_scope else pending_role if left else "", left), symbol, {}


def _threat_transition(is_intended: bool, symbol: Symbol) -> Arc:
    weight = {"threat": 1, "intended": is_intended} if symbol.role == "victim" else {}
    return (
        symbol.role == "intent" or is_intended and symbol.role != "end",
        symbol,
        weight,
    )


def _insult_transition(state: None, symbol: Symbol) -> Arc:
    return state, symbol, {"insult": symbol.role == "insult"}


def compose_grammar() -> ArcTable:
    grammar = (
        Transducer("own", _reported_speech_transition)
        .then(Transducer(0, _negation_transition))
        .then(Transducer(("", 0), _target_transition))
        .then(Transducer(False, _threat_transition))
        .then(Transducer(None, _insult_transition))
    )
    return grammar.tabulate([Symbol(role) for role in ROLES], FEATURES)


def tokenize_clauses(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, quotation marks and clause terminators.

    Every line ends a clause, and other punctuation acts as a word separator.
    """
    texts = pc.replace_substring(pc.utf8_lower(texts), "’", "'")
    texts = pc.binary_join_element_wise(pc.replace_substring(texts, "\n", "."), ".", "")
    texts = pc.replace_substring_regex(
        texts, r"""[^\pL\pN\pM '"“”„«».!?;。！？]+""", " "
    )
    words = Words.of(pc.replace_substring_regex(texts, r'["“”„«».!?;。！？]', r" \0 "))
    return Words(pc.utf8_trim(words.vocabulary, "'"), words.codes, words.offsets)


class Clauses(NamedTuple):
    """Clauses containing an insult or a threat verb, each with its source text index and path feature vector."""

    text: np.ndarray
    features: np.ndarray
    text_lengths: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Insult confidence scores for whole words and for stems, which match by prefix."""

    words: dict[str, float]
    stems: dict[str, float]

    def match(self, texts: pa.Array, grammar: ArcTable) -> Clauses:
        """Compute a feature vector per clause. Clauses with no insult or threat verb score zero and are omitted."""
        words = tokenize_clauses(texts)
        roles, confidence = self._read(words.vocabulary)
        symbols = roles[words.codes]
        clause_offsets = np.append(0, np.flatnonzero(symbols == ROLES.index("end")) + 1)
        match_positions = np.flatnonzero(
            (symbols == ROLES.index("insult")) | (symbols == ROLES.index("threat"))
        )
        clause_indices = np.unique(
            np.searchsorted(clause_offsets, match_positions, side="right") - 1
        )
        starts = clause_offsets[clause_indices]
        lengths = np.diff(clause_offsets)[clause_indices]

        token_indices = concat_ranges(starts, lengths)
        weights = grammar.path_weights(symbols[token_indices])
        undiscounted = (
            weights[:, FEATURES.index("negated")]
            + weights[:, FEATURES.index("reported")]
            == 0
        )
        uncertainty = (
            weights[:, FEATURES.index("insult")]
            * undiscounted
            * (1 - confidence[words.codes[token_indices]])
        )
        weights[:, FEATURES.index("doubt")] = uncertainty
        features = np.add.reduceat(
            weights, lengths_to_offsets(lengths)[:-1], dtype=np.float64
        )
        return Clauses(
            np.searchsorted(words.offsets, starts, side="right") - 1,
            features,
            words.counts,
        )

    def _read(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the role ID and insult confidence of each vocabulary word."""
        confidence = _lookup_scores(vocabulary, self.words)
        for length in STEM_LENGTHS:
            confidence = np.maximum(
                confidence,
                _lookup_scores(
                    pc.utf8_slice_codeunits(vocabulary, 0, length), self.stems
                ),
            )
        role_ids_by_word = {
            word: ROLES.index(role)
            for role, role_words in ROLE_WORDS.items()
            for word in role_words.split()
        }
        roles = _lookup_scores(vocabulary, role_ids_by_word).astype(np.int8)
        roles[(roles == 0) & (confidence > 0)] = ROLES.index("insult")
        return roles, confidence


def _lookup_scores(strings: pa.Array, scores: dict[str, float]) -> np.ndarray:
    indices = (
        pc.index_in(strings, pa.array(list(scores), pa.string()))
        .fill_null(len(scores))
        .to_numpy()
    )
    return np.array([*scores.values(), 0.0])[indices]
