"""Default license templates: short notices, standard headers and full texts of short licenses."""

# License names as they appear in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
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
    "CC0-1.0": ["CC0 1.0"],
}

# Creative Commons license conditions and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_LONG_NAMES = {
    kind: "-".join(map(_CC_TERMS.get, kind.split("-"))) for kind in _CC_KINDS
}
_CC_NAMES = {
    f"CC-{kind}-{version}": [
        f"CC {kind} {version}",
        f"a Creative Commons {_CC_LONG_NAMES[kind]} {version} {jurisdiction} License",
    ]
    for kind in _CC_KINDS
    for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
}

_NOTICES = (
    "Licensed under {}.",
    "Licensed under the terms of {}.",
    "This work is licensed under {}.",
    "This work is licensed under the terms of {}.",
)

# The texts below use the official wording published by the license stewards.
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""

MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""

BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# (license id, template text) pairs. A license can have multiple templates.
TEMPLATES = (
    *(
        (license_id, notice.format(name))
        for license_id, names in (LICENSE_NAMES | _CC_NAMES).items()
        for name in names
        for notice in _NOTICES
    ),
    ("All-Rights-Reserved", "All rights reserved."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("GPL-2.0", _GNU_HEADER.format("General", 2)),
    ("GPL-3.0", _GNU_HEADER.format("General", 3)),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General", 2.1)),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", 3)),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    ("Apache-2.0", APACHE_HEADER),
    ("MPL-2.0", MPL_HEADER),
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT + MIT_TERMS),
    ("ISC", ISC_GRANT),
    ("BSD-2-Clause", BSD_CLAUSES),
    ("BSD-2-Clause", BSD_CLAUSES + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CLAUSES + BSD_THIRD_CLAUSE),
    ("BSD-3-Clause", BSD_CLAUSES + BSD_THIRD_CLAUSE + BSD_DISCLAIMER),
)
