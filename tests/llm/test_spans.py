"""Personal data and secrets against the plain patterns. All credentials, numbers and addresses here are made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from lienlens.llm import personal_data, secret_scan
from rules import documents, prose

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KEY = "9f3a0c77d2b14e5f8a6b"


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(number))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_personal(text):
    return ([("email", *m.span()) for m in EMAIL.finditer(text)]
            + [("ip", *m.span()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15])


def plain_secrets(text):
    found = ([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
             + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
             + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_patterns_equal_the_plain_ones():
    pick = random.Random(8)
    personal = ["a", "@", ".", "-", "+", "1", "23", "255", "256", " ", "(", ")", "4111111111111111", "%", "é", "x.y", "\n"]
    secrets = ["Token", "api_key", "APIKEY", "ſecret", "=", ":", " ", '"', "abcdef12", KEY, "AKIA", "ABCDEFGHIJ1234", "x", "é"]
    for _ in range(20_000):
        text = "".join(pick.choices(personal, k=pick.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_personal(text), text
        text = "".join(pick.choices(secrets, k=pick.randint(1, 12)))
        assert secret_scan.pattern_spans(text) == plain_secrets(text), text
    for text in ("1" * 200_000, "a" * 200_000, "a." * 100_000, "+1" + " " * 200_000, "1 " * 100_000):
        assert personal_data.pattern_spans(text) == []


def test_model_adds_what_patterns_miss_and_leaves_numbers_alone(spark):
    texts = [f"{prose(k, 8)} {x} {prose(k + 1, 8)}" for k in range(60) for x in (
        f"joe.{k}@mail.example.com", f"10.0.{k}.7", "4111 1111 1111 1111", f"+1 (555) 555-01{k:02d}", f"in {1900 + k}", f"{k} of {k + 9}")]
    odd = [None, "", "no data", "see 44 4111111111111111 now", "built in 1987 with 25 rooms"]
    model = personal_data.fit_span_model(documents(spark, texts))
    rows = documents(spark, odd).select("doc_id", personal_data.personal_spans(model, F.col("text")).alias("x")).collect()
    spans = {r["doc_id"]: [(s["kind"], odd[r["doc_id"]][s["start"]:s["end"]]) for s in r["x"]["spans"]] for r in rows}
    assert spans[0] == spans[1] == spans[2] == spans[4] == []
    assert all(kind == "card" for kind, _ in spans[3])
    empty = personal_data.fit_span_model(documents(spark, []))
    assert empty.best_spans("1 2") == []


def test_best_spans_beat_all_other_segmentations():
    pick = random.Random(3)
    personal = ["a", "@", ".", "-", "+", "1", "23", " 4", "(", ") 5", "4111111111111111"]
    texts = ["".join(pick.choices(personal, k=pick.randint(1, 5))) for _ in range(90)]
    texts = [x for x in texts if len(personal_data._atoms(x)[2]) <= 5]  # each atom more makes five times as many
    model = personal_data.train_spans([(x, personal_data.pattern_spans(x)) for x in texts])
    model.weights = np.random.default_rng(3).normal(size=model.weights.shape) * 2  # any weights will do
    for text in texts:
        lattice = personal_data._lattice(text, dict(model.features))
        scores = lattice.scores(model.weights) - personal_data.MARGIN * (np.arange(5) > 0)

        def paths(at, before):
            if at == lattice.size:
                yield 0.0, []
            for segment in np.flatnonzero(lattice.starts == at):
                end = int(lattice.ends[segment])
                for kind in np.flatnonzero(np.isfinite(scores[segment])).tolist():
                    span = [(personal_data.KINDS[kind - 1], lattice.places[at], lattice.places[end])] if kind else []
                    for total, rest in paths(end, kind):
                        yield total + scores[segment, kind] + model.steps[before, kind], span + rest

        assert model.best_spans(text) == max(paths(0, 0))[1], text


def test_automaton_tells_formats_apart():
    pick = random.Random(2)
    keys = ["k-" + "".join(pick.choices("0123456789abcdef", k=24)) for _ in range(200)]
    automaton = secret_scan.infer_automaton(keys[:150])
    assert len(automaton.moves) < 100
    assert sum(automaton.score(key) >= automaton.least for key in keys[150:]) >= 40
    assert all(automaton.score(x) < automaton.least for x in ("some-long-article-name-2024", "ABCDEFGHIJ0123456789KLMN"))


def test_secrets_are_replaced(spark):
    texts = [f'{prose(1, 5)} token = "{KEY}" end', None, "", "nothing here"]
    formats = secret_scan.fit_formats(documents(spark, texts))
    rows = documents(spark, texts).select("doc_id", secret_scan.without_secrets(formats, F.col("text"))).collect()
    assert [r[1] for r in sorted(rows)] == [f'{prose(1, 5)} [SECRET]" end', None, "", "nothing here"]
    assert secret_scan.fit_formats(documents(spark, [])) == []


def test_secrets_of_any_length_are_found_by_their_format(spark):
    pick = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    for length in (16, 342):
        made_up = ["".join(pick.choices(letters, k=length - 1)) + "7" for _ in range(80)]
        formats = secret_scan.fit_formats(documents(spark, [f"{prose(k, 5)} token = {x} end" for k, x in enumerate(made_up[:60])]))
        found = [secret_scan.find_secrets(f"see {x} here", formats) for x in made_up[60:]]
        assert sum(spans == [(secret_scan.FORMAT, 4, 4 + length)] for spans in found) >= 16, length
        assert secret_scan.find_secrets("internationalization in 2024-01-15 of some-long-name-7", formats) == []
