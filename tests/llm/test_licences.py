"""Licence texts in altered forms, and texts that only resemble them."""

from aulametrics.llm.licence_texts import LICENCES
from aulametrics.llm.licences import canonical, find_licences


def test_altered_copies_are_found_and_others_are_not(spark):
    mit = LICENCES[0][1]
    bsd = next(text for name, text in LICENCES if name == "BSD-3-Clause")
    rows = [(1, mit), (2, "Copyright (c) 2020-2024 A. Person <a@example.com>\nAll rights reserved.\n\n" + mit.upper().replace(",", " ,")),
            (3, mit.replace("sublicense", "sub-license").replace("License", "Licence").replace("\n", "\r\n   * ")),
            (4, mit.replace("free of charge", "for a fee")), (5, bsd.replace("copyright holder nor", "copyright\nowner nor")),
            (6, "A story.\n\n  released under the M.I.T. license\n*Released under the MIT Licence*"), (7, None), (8, " \n"),
            (9, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache Licence version 2.0"), (9, "Licensed under CC BY-NC 4.0."),
            (None, "Released under the MIT License."), (10, "Not released under the MIT License.")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    found = [(r.doc_id, r.licence, r.notices) for r in find_licences(docs).collect()]
    assert len(found) == len(rows)
    by_id = {i: (whole, notices) for i, whole, notices in found if i != 9}
    assert by_id == {1: ("MIT", []), 2: ("MIT", []), 3: ("MIT", []), 4: (None, []), 5: ("BSD-3-Clause", []), 6: (None, ["MIT"]),
                     7: (None, []), 8: (None, []), None: ("MIT", ["MIT"]), 10: (None, [])}
    assert [x for x in found if x[0] == 9] == [(9, "CC-BY-NC-4.0", ["Apache-2.0", "CC-BY-NC-4.0"])] * 2
    assert find_licences(docs.limit(0)).count() == 0


def test_full_texts_titles_and_list_markers(spark):
    full = {}
    for name, text in LICENCES:
        full[name] = max(full.get(name, ""), text, key=len)
    mit, bsd = full["MIT"], next(text for name, text in LICENCES if name == "BSD-3-Clause")
    body = mit.removeprefix("MIT License")
    assert body != mit
    long = [(name, text) for name, text in full.items() if len(text) > 5000]
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= {n for n, _ in long}
    texts = [*long, *((n, " ".join(t.split("\n\n", 1)[1].split("\n"))) for n, t in long if n == "MPL-2.0"),
             ("Apache-2.0", full["Apache-2.0"].split("APPENDIX")[0]),
             ("GPL-2.0-only", full["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
                                                           "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
             ("MIT", body), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n" + body),
             ("BSD-3-Clause", "BSD 3-Clause License\n\n" + bsd), ("BSD-3-Clause", bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
             (None, "BSD 3-Clause License"), ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2.\n")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.licence for r in find_licences(docs).collect()} == {i: name for i, (name, _) in enumerate(texts)}
    assert len({canonical(text)[0] for text in full.values()}) == len(full)
