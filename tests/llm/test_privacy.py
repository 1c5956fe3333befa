"""Terms that disclose personal data are found and generalised everywhere."""

from __future__ import annotations

import random
import re

from reglens.llm import privacy
from tests.llm.conftest import prose

#: Made up for the test, like the addresses below.
OWNERS = ["Quibbledorf", "Snorvandel", "Trimblewick", "Oskarvane"]


def test_owners_of_addresses_seen_once_disappear_from_all_texts(docs_of):
    texts = [f"{name} wrote {prose(i, 90)} write to the {name} {name.lower()}@mail{i}.example the end" for i, name in enumerate(OWNERS)]
    texts += [f"the tale of {OWNERS[0]}, and the Quibbledorfs", "the end of the tale and write to the rest " * 200_000]
    docs = docs_of(texts)
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    for i, name in enumerate(OWNERS):
        assert clean[i] == f"[TERM] wrote {prose(i, 90)} write to the [TERM] [EMAIL] the end"
    assert clean[4] == "the tale of [TERM], and the Quibbledorfs" and clean[5] == texts[5]
    found = {r.doc_id: r for r in privacy.personal_data(docs).collect()}
    assert [found[i].n_term for i in range(6)] == [2, 2, 2, 2, 1, 0] and found[4].spans == "term:12:23"


def test_disclosing_terms_disappear_from_whole_texts(docs_of):
    """The made-up owner's name also stands far from the address, and in a text without it."""
    texts = [f"Vexlebrand wrote {prose(1, 90)} {'the end of Vexlebrand x@mail.example and the end ' * 5}",
             "the tale of VEXLEBRAND, and the Vexlebrands", "the end of the tale and the rest " * 2_000]
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs_of(texts)).collect()}
    assert clean[0].startswith("[TERM] wrote ") and clean[0].count("[TERM] [EMAIL]") == 5
    assert clean[1] == "the tale of [TERM], and the Vexlebrands" and clean[2] == texts[2]


def test_rare_words_beside_an_address_by_chance_stay(docs_of):
    """Both made-up words are equally rare; the owner's comes back beside and near the address."""
    common = "the end of the tale and write to the rest "
    texts = [f"Florquin wrote {prose(1, 60)} write to the Florquin florq@mail.example brindlewort and write to the end",
             f"a brindlewort {prose(3, 60)}", f"Florquin {prose(4, 60)}", common * 50_000]
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs_of(texts)).collect()}
    assert clean[1] == texts[1]
    assert clean[0].count("[TERM]") == 2 and "brindlewort" in clean[0] and clean[2].startswith("[TERM] ")


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def spans_by_form(text: str) -> str:
    """The four kinds found by plain regular expressions, one match at a time."""
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)}
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in rules.items()
                    for m in re.finditer(pattern, text) if valid(m[0]))


def test_spans_equal_those_of_plain_expressions(docs_of):
    """Random made-up texts, up to one with far more matches than a block holds."""
    rng = random.Random(4)
    parts = ["a@b.example", "x.y+z@q-1.example.test", "1.2.3.4", "300.1.1.1", "10.20.30.40.50", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-5678", "+1 2", "12", "7", "é…", "𝒳", ".", "@", "-", "word"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "\n", ", ", ""]) for _ in range(n)) for n in [*range(60), 300, 9000]]
    found = {r.doc_id: r for r in privacy.personal_data(docs_of(texts)).collect()}
    for i, text in enumerate(texts):
        assert ",".join(s for s in found[i].spans.split(",") if not s.startswith("term")) == spans_by_form(text)
