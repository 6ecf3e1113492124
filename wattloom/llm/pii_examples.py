"""Generate synthetic PII training examples for unlabelled corpora.

All names, numbers and credentials are randomly generated and embedded in filler text. The examples also include
hard negatives that resemble PII, such as dates, prices, versions and organisation names.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from wattloom.llm.pii_patterns import KINDS, Span, luhn_sum

# Entity and context templates by PII kind. "#" is a random digit; "_" marks the entity's position in its context.
ENTITY_TEMPLATES = {
    "email": "{user}@{host}.{tld}|{user} at {word} dot {tld}|{user} [at] {word} [dot] {tld}"
    "|{user}(at){word}(dot){tld}|{word} dot {word} AT {word} DOT {tld}|{user} @ {host}.{tld}",
    "ip": "{octet}.{octet}.{octet}.{octet}|{octet}[.]{octet}[.]{octet}[.]{octet}"
    "|2001:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}",
    "card": "{card}",
    "phone": "+# (###) ###-####|+## ## #### ####|(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|+###########",
    "secret": "{hex}|{key}|{word}##",
    "name": "{Word} {Word}",
    "address": "{count} {Word} {street}|{count} {Word} {Word} {street}",
    "national_id": "###-##-####",
}
CONTEXT_TEMPLATES = {
    "email": "_|_|email: _|write to _|<_>",
    "ip": "_|_|from _|IP _",
    "card": "_|_|card _|card number: _",
    "phone": "_|_|call _|tel: _|phone _",
    "secret": '{credential}=_|{credential} = "_"|{credential}: _|"{credential}": "_"|{credential}=\'_\'',
    "name": "{title}. _|{title} _|my name is _|Dear _,|signed by _|Name: _|Regards, _",
    "address": "_|lives at _|address: _",
    "national_id": "_|SSN _|social security number _",
}
# Keys with a provider prefix are recognisable without context.
PREFIXED_KEY_TEMPLATES = "AKIA{upper}|AKIA{upper}|ghp_{key}|sk_live_{key}"
HARD_NEGATIVE_TEMPLATES = (
    "{count}|{count} {word}|in 19##|20##-0#-1#|##/##/20##|##:##:##|$#,###.##|#,###,###|##%|#.#|#.##|v#.#.#|version #"
    "|Version #.#|{count} {count} {count}|pages ###-###|19##-20##|ISBN 978-#-###-#####-#|order ########|(###)"
    '|id #############|commit {hex}|sha256: {hex}|{word}={count}|{word} = "{word}#"|{word}#|{WORD}-{WORD} #.#'
    "|{WORD}##|{Word} {Word}|the {Word} {Word}|in {Word} {Word}|{WORD} {Word} {Word} {Word}|{count} {Word} {Word}"
    "|{Word} {Word}, {Word} #.#|a dot {word}|at the dot|@{word}|https://{host}.{tld}/{word}/####|key: {word}|room ###"
    "|{serial}|{serial}|{serial}|{serial}|{serial}|{serial}|{run}|{run}|{run}|{run}|{run}|{run}"
)
COMMON_WORDS = (
    "the of and to in is at on for with by was a from this that it as".split()
)

Example = tuple[str, list[Span]]


def generate_synthetic_examples(
    words: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate ``(text, entity spans)`` examples, each with one or two entities or hard negatives among ``words``."""
    generator = _ExampleGenerator(words, Random(seed))
    return [generator.line() for _ in range(n_examples)]


class _ExampleGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self._words = words or COMMON_WORDS
        self._random = rng
        self._fields = {
            "word": lambda: self._word().lower(),
            "Word": lambda: self._drawn(string.ascii_lowercase, 3, 9).title(),
            "WORD": lambda: self._drawn(string.ascii_uppercase, 2, 5),
            "user": lambda: self._fill("{word}|{word}.{word}|{word}##|{word}.##"),
            "host": lambda: self._fill("{word}|{word}.{word}|{word}#.{word}"),
            "tld": lambda: self._fill("com|com|org|net|edu|io|de|fr"),
            "title": lambda: self._fill("Mr|Mrs|Ms|Dr|Prof"),
            "street": lambda: self._fill(
                "Street|Avenue|Road|Lane|Drive|Boulevard|Ave|Rd"
            ),
            "credential": lambda: self._fill(
                "password|Password|passwd|pwd|token|secret|api_key|API_KEY|access_key"
            ),
            "octet": lambda: str(rng.randrange(256)),
            "count": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
            "quad": lambda: self._drawn("0123456789abcdef", 4, 4),
            "hex": lambda: self._drawn("0123456789abcdef", 10, 48),
            "key": lambda: self._drawn(string.ascii_letters + string.digits, 12, 40)
            + self._fill("#"),
            "upper": lambda: self._drawn(string.ascii_uppercase + string.digits, 15, 15)
            + self._fill("#"),
            "card": lambda: self._sixteen_digits(luhn_error=0),
            "serial": lambda: self._sixteen_digits(luhn_error=rng.randint(1, 9)),
            "run": self._run,
        }

    def line(self) -> Example:
        text, spans = self._prose(), []
        for _ in range(self._random.choice((1, 1, 2))):
            if self._random.random() < 0.5:
                text += self._fill(HARD_NEGATIVE_TEMPLATES)
            else:
                kind = self._random.choice(KINDS)
                is_prefixed_key = kind == "secret" and self._random.random() < 0.3
                before, after = self._random.choice(
                    ["_"] if is_prefixed_key else CONTEXT_TEMPLATES[kind].split("|")
                ).split("_")
                text += self._fill(before)
                entity = self._fill(
                    PREFIXED_KEY_TEMPLATES
                    if is_prefixed_key
                    else ENTITY_TEMPLATES[kind]
                )
                if "{title}" in before and self._random.random() < 0.5:
                    entity = entity.split()[-1]
                spans.append(
                    Span(len(text), KINDS.index(kind), len(text) + len(entity))
                )
                text += entity + self._fill(after)
            text += self._fill(" | | | |. |, |.\n") + self._prose()
        return text, spans

    def _prose(self) -> str:
        words = (
            self._word() + self._fill(" | | | | | | |, |. ")
            for _ in range(self._random.choice((0, 1, 2, 3, 5)))
        )
        return "".join(
            word.capitalize() if self._random.random() < 0.15 else word
            for word in words
        )

    def _run(self) -> str:
        """Generate words with uniform casing and separators to mimic headings, menus, lists and all-caps text."""
        apply_case = self._random.choice((str.lower, str.upper, str.title))
        punctuation = self._random.choice("!!??.,;:|/*-'") * self._random.randint(0, 3)
        separator = self._fill("|| ") + punctuation + " "
        return separator.join(
            apply_case(self._word()) for _ in range(self._random.randint(3, 8))
        )

    def _word(self) -> str:
        return self._random.choice(
            COMMON_WORDS if self._random.random() < 0.2 else self._words
        )

    def _fill(self, templates: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return (
                self._fields[match[1]]()
                if match[1]
                else self._random.choice(string.digits)
            )

        return re.sub(
            r"\{(\w+)\}|#",
            expand_placeholder,
            self._random.choice(templates.split("|")),
        )

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _sixteen_digits(self, luhn_error: int) -> str:
        digits = self._drawn(string.digits, 15, 15)
        digits += str((luhn_error - luhn_sum(digits + "0")) % 10)
        return self._fill("|| |-|.|/").join(
            digits[start : start + 4] for start in range(0, 16, 4)
        )
