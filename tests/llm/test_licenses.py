import math
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.llm.license_templates import TEMPLATES
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import prose
from tests.rows import create_df

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def scan_files(spark, files, **options):
    indexed_files = [(index, *file) for index, file in enumerate(files)]
    files_df = create_df(spark, "n int, path string, text string", indexed_files)
    return scan_licenses(files_df, **options).orderBy("n").collect()


def as_comment(license_id):
    template = max((text for name, text in TEMPLATES if name == license_id), key=len)
    lines = [
        "Copyright (c) 2020 Made-up Ltd.",
        "All rights reserved.",
        *textwrap.wrap(template, 60),
    ]
    return "".join(f"// {line}\n" for line in lines) + "\nint main() {}\n"


def test_detects_license_notices_anywhere_in_text(spark):
    cases = {
        f"{prose(1, 5000)}\n{MIT}": "MIT",
        f"{prose(2, 50)}\n{APACHE}\n{prose(3, 50)}": "Apache-2.0",
        "This work is licenced under the GNU General Public\nLicence, version 2.": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "# SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "She lost her driving license under the sofa.": None,
        prose(4, 100): None,
        **{
            as_comment(name): name
            for name in ("BSD-2-Clause", "BSD-3-Clause", "LGPL-3.0", "MIT")
        },
    }
    rows = scan_files(spark, [(f"{n}.txt", text) for n, text in enumerate(cases)])
    assert [row.license for row in rows] == list(cases.values())


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("A", "license red red green"), ("B", "license green blue")]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    text = "license red green pink"
    expected = sum(
        weight * vectorize(templates[0][1])[term]
        for term, weight in vectorize(text).items()
    )
    (row,) = scan_files(spark, [("a", text)], templates=templates, min_similarity=0.1)
    assert (row.license, row.similarity) == ("A", pytest.approx(expected, abs=1e-6))


def test_files_inherit_from_nearest_license_file(either_spark):
    files = [
        ("repo/LICENSE", MIT, "MIT", False),
        ("repo/a/b/c/deep.py", None, "MIT", True),
        ("repo/a/b/c/deep.py", None, "MIT", True),
        ("repo/a/LICENSE.md", "ask us", "MIT", True),
        ("repo/a/own.py", APACHE, "Apache-2.0", False),
        ("repo/a/own.py", "", "MIT", True),
        ("./repo//vendor/COPYING.txt", APACHE, "Apache-2.0", False),
        ("/repo/vendor/lib/x.c", "code", "Apache-2.0", True),
        ("repo/vendored/x.c", "code", "MIT", True),
        ("repository/x.c", "code", None, False),
        ("top.c", "code", None, False),
        (None, "code", None, False),
        (None, MIT, "MIT", False),
    ]
    rows = scan_files(either_spark, [file[:2] for file in files])
    assert [(row.license, row.inherited) for row in rows] == [
        file[2:] for file in files
    ]
    assert rows[1].license_path == "repo/LICENSE"


def test_root_license_propagates_through_skewed_directory_tree(spark_at_scale):
    files = [("LICENSE", MIT)] + [(f"d{n % 2 and n}/f{n}", "") for n in range(1500)]
    assert Counter(row.license for row in scan_files(spark_at_scale, files)) == {
        "MIT": 1501
    }
