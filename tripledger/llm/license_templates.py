"""Default licence texts and notices used as templates by the licence scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a licence, with its SPDX identifier."""

    license: str
    text: str


# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    **{
        f"CC-BY-{code}-4.0": [
            f"CC BY-{code} 4.0",
            f"a Creative Commons Attribution-{terms} 4.0 International License",
        ]
        for code, terms in {
            "SA": "ShareAlike",
            "ND": "NoDerivatives",
            "NC": "NonCommercial",
            "NC-SA": "NonCommercial-ShareAlike",
            "NC-ND": "NonCommercial-NoDerivatives",
        }.items()
    },
}
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

# The published text of short licences, and the standard notices for longer ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

TEMPLATES = (
    Template("MIT", _MIT_GRANT),
    Template("MIT", f"{_MIT_GRANT}\n\n{_MIT_TERMS}"),
    Template("ISC", _ISC_GRANT),
    Template("BSD-2-Clause", f"{_BSD_TWO_CLAUSES}\n\n{_BSD_DISCLAIMER}"),
    Template(
        "BSD-3-Clause",
        f"{_BSD_TWO_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
    ),
    Template("Apache-2.0", _APACHE_NOTICE),
    Template("MPL-2.0", _MPL_NOTICE),
    Template("GPL-2.0", _GNU_NOTICE.format(kind="General", version="2")),
    Template("GPL-3.0", _GNU_NOTICE.format(kind="General", version="3")),
    Template("LGPL-2.1", _GNU_NOTICE.format(kind="Lesser General", version="2.1")),
    Template("LGPL-3.0", _GNU_NOTICE.format(kind="Lesser General", version="3")),
    Template("AGPL-3.0", _GNU_NOTICE.format(kind="Affero General", version="3")),
    Template("Unlicense", _UNLICENSE_OPENING),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *[
        Template(spdx_id, f"{prefix} {name}.")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ],
)
