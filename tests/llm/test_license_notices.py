"""Every license notice and short name is found in a sentence made up for the test."""

from __future__ import annotations

import pytest

from kursmart.llm.license_notices import NOTICES, SHORT_NAMES
from kursmart.llm.license_scan import JOINED_VERSIONS, scan

SENTENCES = {
    "gpl": ["licensed under GPLv3", "It is under the GPL v2 or later.", "GPL-2.0 licensed", "(GPLv2)"],
    "lgpl": ["licensed under the LGPL v2.1", "subject to the LGPLv3", "License: LGPL-2.1", "uses LGPLv2.1 code"],
    "agpl": ["under the AGPL", "released under AGPLv3", "AGPL-3.0 license", "an AGPLv3 server"],
    "fdl": ["This manual is under the GFDL 1.3.", "License: GNU FDL"],
    "apache": ["available under Apache-2.0", "License: ASL 2.0", "ApacheV2"],
    "mit": ["released under MIT/X11", "MIT/Expat licensed"],
    "bsd": ["under 3-clause BSD", "License: BSD-2-Clause", "New BSD license"],
    "mpl": ["released under MPL 2.0", "MPL-1.1 licensed", "MPLv2"],
    "epl": ["provided under EPL-2.0", "License: EPL", "EPLv2"],
    "eupl": ["subject to the EUPL v1.2", "EUPL licensed", "EUPLv1.2"],
    "cddl": ["covered by the CDDL 1.0", "CDDL license", "CDDLv1.1"],
    "boost": ["distributed under BSL-1.0"],
    "artistic": ["under Artistic-2.0"],
    "unlicense": ["released under the Unlicense"],
    "wtfpl": ["published under WTFPL v2"],
    "ofl": ["fonts under the OFL 1.1", "SIL OFL licensed"],
    "python": ["under the PSF license"],
    "cc0": ["data under CC0 1.0", "License: CC0"],
}


@pytest.mark.parametrize("label", sorted({*SENTENCES, *SHORT_NAMES, *JOINED_VERSIONS}))
def test_short_names_are_found(label):
    for sentence in SENTENCES[label]:
        assert scan(f"Some tool. {sentence}".encode())["labels"] == [label], sentence


@pytest.mark.parametrize("label", NOTICES)
def test_notices_are_found(label):
    for notice in filter(None, map(str.strip, NOTICES[label].split("\n"))):
        assert label in scan(f"Some tool.\n# {notice.upper()}, and more".encode())["labels"], notice


def test_words_that_only_look_like_names_are_left():
    for text in ("They live under the bridge", "a simple example", "boost your sales under pressure", "artistic work subject to taste"):
        assert scan(text.encode())["labels"] == []
