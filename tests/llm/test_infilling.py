"""Fill-in-the-middle texts against a plain version with slices."""

import hashlib
import re

import pytest

from starforge.llm.infilling import BLOCK, fill_in_middle, restored_text


def units_of(text, unit):
    if unit == "character":
        return list(text)
    cut = re.sub(r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", "\ue000", text)
    parts = cut.split("\ue000") if text else []
    return ["".join(parts[:2]), *parts[2:]] if len(parts) > 1 and not parts[0].strip("\x20\t\n\x0b\x0c\r") else parts


def expected(doc_id, text, unit):
    units = units_of(text or "", unit)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return doc_id, n, "plain", None, None, text or ""
    a, b = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if order % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["character", "word"])
def test_cuts_equal_slices(spark, unit):
    """The texts are made up: short, long, of wide characters, with markers and parts of them."""
    texts = [None, "", "a", "é", " ", "\n a  b ", "x<P>y", "<S", "<<P", "\x00 \U0001f600́ c", "é" * (3 * BLOCK) + " b", "word " * 9000, "y" * (2 * BLOCK), " " * BLOCK + "z"]
    texts += [f"<é {i} ß\r\n" * (i % 17) for i in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows += [rows[30], (None, "no id", "")]
    cut = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3), unit)
    got = cut.select("*", restored_text().alias("restored")).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(repr(expected(i, t, unit)) for i, t, _ in rows)
    originals = {i: t or "" for i, t, _ in rows}
    assert all(r.restored == originals[r.doc_id] for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_other_markers_and_no_rows(spark):
    markers = ("[pre]", "[suf]", "[mid]")
    docs = spark.createDataFrame([(i, "<P> a.b [c]") for i in range(50)], "doc_id long, text string")
    cut = fill_in_middle(docs, markers=markers)
    assert {r[0] for r in cut.select(restored_text(markers=markers)).collect()} == {"<P> a.b [c]"}
    assert cut.where("form != 'plain'").count() > 30
    assert fill_in_middle(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(docs, "line")
