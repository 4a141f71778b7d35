"""What each license is called for short, and sentences of its usual notices and of its own text.

Short names are regular expressions over normalized words (``GPLv2.1`` is ``gplv2 1``). Notices are
written as they stand in documents; each line is one rule.
"""

SHORT_NAMES = {
    "gpl": r"(?:gnu )?gpl(?:(?: ?v| version)? ?[123](?: 0)?)?",
    "lgpl": r"(?:gnu )?(?:lgpl|lesser gpl|library gpl)(?:(?: ?v| version)? ?(?:2 1|2 0|3 0|2|3))?",
    "agpl": r"(?:gnu )?(?:agpl|affero gpl)(?:(?: ?v| version)? ?[13](?: 0)?)?",
    "fdl": r"(?:gnu fdl|gfdl)(?:(?: ?v| version)? ?1 [123])?",
    "apache": r"(?:apache ?v?2(?: 0)?|asl ?v?2(?: 0)?|al2 0)",
    "mit": r"(?:mit x11|x11 mit|mit expat|expat mit)",
    "bsd": r"(?:[0234] ?clause bsd|bsd [0234] ?clause|bsd[234]|freebsd license|new bsd|modified bsd|simplified bsd)",
    "mpl": r"mpl(?:(?: ?v| version)? ?(?:1 0|1 1|2 0|2))?",
    "epl": r"epl(?:(?: ?v| version)? ?[12](?: 0)?)?",
    "eupl": r"eupl(?:(?: ?v| version)? ?1 [012])?",
    "cddl": r"cddl(?:(?: ?v| version)? ?1 [01])?",
    "boost": r"(?:bsl ?1 0|boost 1 0)",
    "artistic": r"artistic ?(?:v ?)?[12] 0",
    "unlicense": r"(?:the )?unlicense",
    "wtfpl": r"wtfpl(?:(?: ?v| version)? ?2)?",
    "ofl": r"(?:sil )?ofl(?:(?: ?v| version)? ?1 [01])?",
    "python": r"(?:psfl|psf license|psf 2 0)",
    "cc0": r"cc0(?: 1 0)?",
}

NOTICES = {
    "mit": """
        to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software
        use of this source code is governed by an MIT-style
        in an action of contract, tort or otherwise, arising from, out of or in connection with the software
    """,
    "apache": """
        you may not use this file except in compliance with the License
        licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements
        www.apache.org/licenses/LICENSE-2.0
        terms and conditions for use, reproduction, and distribution
        each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license
        This product includes software developed by the Apache Software Foundation
        This product includes software developed at The Apache Software Foundation
    """,
    "gpl": """
        www.gnu.org/licenses/gpl
        www.gnu.org/copyleft/gpl
        The licenses for most software are designed to take away your freedom to share and change it
        The GNU General Public License is a free, copyleft license for software and other kinds of works
        You should have received a copy of the GNU General Public License
        under the terms of the GNU General Public License as published by the Free Software Foundation
        The GNU General Public License does not permit incorporating your program into proprietary programs
    """,
    "lgpl": """
        www.gnu.org/licenses/lgpl
        www.gnu.org/copyleft/lesser
        This library is free software; you can redistribute it and/or modify it
        You should have received a copy of the GNU Lesser General Public License
        You should have received a copy of the GNU Library General Public License
        This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3
        A program that contains no derivative of any portion of the Library, but is designed to work with the Library
    """,
    "agpl": """
        www.gnu.org/licenses/agpl
        You should have received a copy of the GNU Affero General Public License
        specifically designed to ensure cooperation with the community in the case of network server software
        all users interacting with it remotely through a computer network
    """,
    "fdl": """
        www.gnu.org/licenses/fdl
        www.gnu.org/copyleft/fdl
        Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License
        with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts
        to make a manual, textbook, or other functional and useful document free in the sense of freedom
    """,
    "bsd": """
        Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer
        Redistributions in binary form must reproduce the above copyright notice
        may be used to endorse or promote products derived from this software without specific prior written permission
        All advertising materials mentioning features or use of this software must display the following acknowledgement
        use of this source code is governed by a BSD-style
        opensource.org/licenses/BSD
    """,
    "mpl": """
        mozilla.org/MPL
        This Source Code Form is subject to the terms of the Mozilla Public License
        The contents of this file are subject to the Mozilla Public License
        If a copy of the MPL was not distributed with this file
        This Source Code Form is "Incompatible With Secondary Licenses"
    """,
    "epl": """
        www.eclipse.org/legal/epl
        This program and the accompanying materials are made available under the terms of the Eclipse Public License
        the accompanying program is provided under the terms of this Eclipse Public License
    """,
    "eupl": """
        Licensed under the EUPL
        This European Union Public Licence (the 'EUPL') applies to the Work
        joinup.ec.europa.eu/software/page/eupl
    """,
    "cddl": """
        The contents of this file are subject to the terms of the Common Development and Distribution License
        When distributing Covered Code, include this CDDL HEADER in each file
        CDDL HEADER START
        www.opensolaris.org/os/licensing
    """,
    "isc": """
        provided that the above copyright notice and this permission notice appear in all copies
        the author disclaims all warranties with regard to this software including all implied warranties
        opensource.org/licenses/ISC
    """,
    "artistic": """
        The intent of this document is to state the conditions under which a Package may be copied
        you can redistribute it and/or modify it under the same terms as Perl itself
        This license establishes the terms under which a given free software Package may be copied, modified
        www.perlfoundation.org/artistic_license_2_0
    """,
    "boost": """
        www.boost.org/LICENSE_1_0.txt
        obtaining a copy of the software and accompanying documentation covered by this license
        unless such copies or derivative works are solely in the form of machine-executable object code
    """,
    "zlib": """
        The origin of this software must not be misrepresented; you must not claim that you wrote the original software
        Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software
        This notice may not be removed or altered from any source distribution
    """,
    "unlicense": """
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software
        We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors
        please refer to <http://unlicense.org
    """,
    "wtfpl": """
        You just DO WHAT THE FUCK YOU WANT TO
        Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed
        www.wtfpl.net
    """,
    "ofl": """
        This Font Software is licensed under the SIL Open Font License
        scripts.sil.org/OFL
        to stimulate worldwide development of collaborative font projects
        Neither the Font Software nor any of its individual components, in Original or Modified Versions, may be sold by itself
    """,
    "python": """
        This LICENSE AGREEMENT is between the Python Software Foundation
        PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license
        PSF is making Python available to Licensee on an "AS IS" basis
    """,
    "cc-by": """
        creativecommons.org/licenses/by/
        By exercising the Licensed Rights, You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License
    """,
    "cc-by-sa": """
        creativecommons.org/licenses/by-sa
        Text is available under the Creative Commons Attribution-ShareAlike License
    """,
    "cc-by-nd": "creativecommons.org/licenses/by-nd",
    "cc-by-nc": "creativecommons.org/licenses/by-nc/",
    "cc-by-nc-sa": "creativecommons.org/licenses/by-nc-sa",
    "cc-by-nc-nd": "creativecommons.org/licenses/by-nc-nd",
    "cc0": """
        creativecommons.org/publicdomain/zero
        has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law
        To the extent possible under law, the author has waived all copyright and related or neighboring rights
        To the extent possible under law, the person who associated CC0 with this work has waived all copyright
    """,
    "public-domain": """
        The author disclaims copyright to this source code
        creativecommons.org/publicdomain/mark
        This work is in the public domain
        This file is in the public domain
    """,
    "proprietary": """
        Unauthorized copying of this file, via any medium, is strictly prohibited
        No part of this publication may be reproduced, stored in a retrieval system
        This software is the confidential and proprietary information of
        may not be used, copied or disclosed except in accordance with the terms of a license agreement
    """,
}
