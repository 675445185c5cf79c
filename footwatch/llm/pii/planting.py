"""Generate labelled examples by injecting synthetic PII into sentences from an unlabelled corpus."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, split, xxhash64

from footwatch.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    PREFILTER_PATTERN,
)
from footwatch.llm.pii.rules import Span, extract_digits, iban_remainder, luhn_remainder
from footwatch.llm.sampling import sample_doc_ids, attach_texts

Example = tuple[str, Sequence[Span]]

# Each of these template placeholders is replaced by a random character from its alphabet. A count
# in braces repeats the placeholder.
TEMPLATE_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
# Templates that are PII regardless of context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *(
            "~{6}@~{7}.com",
            "~{3}é~{2}.~{6}@~{5}.org",
            "~{5}ñ@~{6}.~{2}",
            "~{4} @ ~{6}.net",
        ),
        *(
            "~{5} [at] ~{7} [dot] com",
            "~{4}.~{5}(at)~{6}.~{2}",
            "~{6}## at ~{5} dot org",
        ),
    ),
    "ip": (
        *("1##.!#.1##.!#", "!#.1##.!.1##"),
        *("2001:%{4}::%{3}", "2%{3}:%{4}:%{3}:%:%{4}:%{4}:%:%{4}"),
    ),
    "card": (
        *("4#{15}", "5#{15}", "6#{15}", "4### #### #### ####", "5###-####-####-####"),
        *("37#{13}", "34## ###### #####"),
    ),
    "phone": (
        *(
            "+1 (!##) !##-####",
            "(!##) !##-####",
            "!##-!##-####",
            "!##.!##.####",
            "1-!##-!##-####",
        ),
        *(
            "+!# !# #### ####",
            "+!#{10}",
            "+!# ! ## ## ## ##",
            "0! ## ## ## ##",
            "0!# #### ####",
        ),
    ),
    "ssn": ("1##-!#-!###", "4##-!#-!###", "5##-#!-###!"),
    "iban": (
        *("DE00#{18}", "DE00 #### #### #### #### ##"),
        *("GB00 ^{4} #### #### #### ##", "FR00#{23}"),
    ),
    "secret": ("AKIA^{8}!^{7}", "ghp_*{20}#*{15}", "sk-*{9}#*{22}", "xoxb-#{11}-*{24}"),
}
# Templates that are PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "phone": ("!#{9}", "!##-####", "0!#{8}", "!## ### ###", "0!## #{7}"),
    "ssn": ("2##!#!###", "3## !# !###"),
    "secret": ("%{20}#%{19}", "%{16}#%{15}", "*{12}#*{15}", "%{32}#%{31}"),
}
NON_PII_TEMPLATES = (
    *(
        "20##-0!-1#",
        "1#/0!/19##",
        "2#.0!.20##",
        "20##-1#-0! 1#:3#:0#",
        "19##-20##",
        "20## 20##",
    ),
    *(
        "!#{6}",
        "!#{7}",
        "!#{11}",
        "1#{9}",
        "1#{12}",
        "9#{15}",
        "!#{13}",
        "! ### ###",
        "!# ### ###",
    ),
    *("!.#{8}", "!#.#{6}", "!#{5}.##", "$!#{7}"),
    *("978-#-###-#####-#", "#-###-#####-#", "#####-####"),
    *(
        "!# !# !# !# !#",
        "! ! ! ! ! ! ! !",
        "!## !## !## !##",
        "!.#.## !.##",
        "1.!.#.!#.#.!",
    ),
    *(
        "%{8}-%{4}-4%{3}-a%{3}-%{12}",
        "^^##^^^^#{8}",
        "~{7}-~{6}-~{5}-20##",
        "~{9}_~{8}_v#_~{4}",
    ),
    *("%%:%%:%%:%%:%%:%%", "~{4} at ~{7}.com", "~{6} at ~{4}.~{5}"),
)


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 3000, max_docs: int = 300
) -> list[Example]:
    """Inject synthetic values into ``num_examples`` sentences from at most ``max_docs`` documents.

    Sentences that match the PII prefilter are excluded, so the injected spans are the complete
    ground truth. If no sentences remain, the values are generated without surrounding sentences.
    """
    sentence = explode(split("text", r"(?<=[.!?])\s|\n")).alias("sentence")
    sentences = attach_texts(sample_doc_ids(docs, max_docs), docs).select(sentence)
    eligible = sentences.filter(length("sentence").between(1, 200))
    eligible = eligible.filter(~col("sentence").rlike(PREFILTER_PATTERN))
    sampled_rows = eligible.orderBy(xxhash64("sentence")).limit(
        num_examples
    ).collect() or [("",)]
    generator = SyntheticPiiGenerator()
    return [
        generator.plant(sampled_rows[index % len(sampled_rows)][0])
        for index in range(num_examples)
    ]


class SyntheticPiiGenerator:
    """Generates synthetic PII and hard negatives, deterministically for a given seed."""

    def __init__(self, seed: int = 0) -> None:
        self._random = random.Random(seed)

    def plant(self, sentence: str) -> Example:
        """Insert one value, or two consecutive values, at a random word boundary in the sentence."""
        words = sentence.split()
        insert_index = self._random.randint(0, len(words))
        text = "".join(f"{word} " for word in words[:insert_index])
        spans = []
        for suffix in [" "] * (self._random.random() < 0.2) + [
            self._pick(" | | |. |, |! |\n")
        ]:
            kind, value, keyword = self._value()
            prefix = keyword and keyword + self._pick(' |: | is | number | = "|=')
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + '"' * prefix.endswith('"') + suffix
        return text + " ".join(words[insert_index:]), spans

    def _value(self) -> tuple[str | None, str, str]:
        """Return a random value's kind (None for non-PII), text and preceding keyword, if any."""
        choice = self._random.choice
        draw = self._random.random()
        non_pii_keyword = choice(["", choice(NON_PII_KEYWORDS.split())])
        if draw < 0.25:
            return None, self._fill(choice(NON_PII_TEMPLATES)), non_pii_keyword
        if draw < 0.31:
            return (
                None,
                self._card(
                    self._fill(choice(UNAMBIGUOUS_TEMPLATES["card"])), valid=False
                ),
                non_pii_keyword,
            )
        templates = AMBIGUOUS_TEMPLATES if draw < 0.55 else UNAMBIGUOUS_TEMPLATES
        kind, template = choice(
            [(kind, template) for kind in templates for template in templates[kind]]
        )
        value = self._fill(template)
        keyword = choice(CONTEXT_KEYWORDS[kind].split())
        if templates is AMBIGUOUS_TEMPLATES:
            value = choice([value, value.upper()])
            return choice([(kind, value, keyword), (None, value, non_pii_keyword)])
        if kind == "card":
            value = self._card(value, valid=True)
        elif kind == "iban":
            value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        return kind, value, choice(["", "", keyword])

    def _card(self, value: str, valid: bool) -> str:
        checksum_offset = 0 if valid else self._random.randint(1, 9)
        return f"{value[:-1]}{(checksum_offset - luhn_remainder(extract_digits(value[:-1]) + '0')) % 10}"

    def _fill(self, template: str) -> str:
        expanded = re.sub(
            r"(.)\{(\d+)\}", lambda match: match[1] * int(match[2]), template
        )
        return "".join(
            self._random.choice(TEMPLATE_ALPHABETS.get(char, char)) for char in expanded
        )

    def _pick(self, options: str) -> str:
        return self._random.choice(options.split("|"))
