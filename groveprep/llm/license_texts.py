"""Wordings of common licenses: short statements, source headers and whole short licenses, by SPDX identifier."""

from __future__ import annotations

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""


def _statements(name: str, *forms: str) -> list[str]:
    """The usual one-line forms for a license's name."""
    return [form.format(name) for form in (*forms, "Released under the {}.", "Released under the terms of the {}.", "Licensed under the terms of the {}.", "Licensed under the {}.", "This work is licensed under the {}.",
                                           "Distributed under the {}.", "SPDX-License-Identifier: {}")]


def _gnu_head(name: str, version: str, year: str) -> str:
    """How the whole text of a GNU license begins."""
    return f"""{name} {version} Copyright (C) {year} Free Software Foundation, Inc. <address> Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed."""


#: Names of the Creative Commons licenses as they are written out.
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _creative(kind: str, version: str) -> list[str]:
    """Short and long statements of a Creative Commons license; up to version 3.0, NoDerivatives was called NoDerivs."""
    name = _CREATIVE[kind] if version == "4.0" else _CREATIVE[kind].replace("Derivatives", "Derivs")
    region = {"4.0": " International", "3.0": " Unported"}.get(version, "")
    return [f"Licensed under CC {kind} {version}.", f"This work is licensed under CC {kind} {version}.", f"SPDX-License-Identifier: CC-{kind}-{version}",
            *(f"Licensed under a Creative Commons {name} {version}{r} License." for r in dict.fromkeys((region, "")))]


WORDINGS: dict[str, list[str]] = {
    "MIT": [*_statements("MIT License"), "SPDX-License-Identifier: MIT",
            f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. {_WARRANTY}"""],
    "Apache-2.0": [*_statements("Apache License, Version 2.0"), "SPDX-License-Identifier: Apache-2.0",
                   """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may
obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
the License for the specific language governing permissions and limitations under the License.""",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "BSD-2-Clause": [*_statements("BSD 2-Clause License"), "SPDX-License-Identifier: BSD-2-Clause", _BSD],
    "BSD-3-Clause": [*_statements("BSD 3-Clause License"), "SPDX-License-Identifier: BSD-3-Clause",
                     f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""],
    "ISC": [*_statements("ISC License"), """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies."""],
    "GPL-2.0": [*_statements("GNU General Public License, version 2"), _GNU.format("General Public License", 2),
                _gnu_head("GNU GENERAL PUBLIC LICENSE", "Version 2, June 1991", "1989, 1991")],
    "GPL-3.0": [*_statements("GNU General Public License, version 3"), _GNU.format("General Public License", 3),
                _gnu_head("GNU GENERAL PUBLIC LICENSE", "Version 3, 29 June 2007", "2007")],
    "LGPL-2.1": [*_statements("GNU Lesser General Public License, version 2.1"), _GNU.format("Lesser General Public License", 2.1),
                 _gnu_head("GNU LESSER GENERAL PUBLIC LICENSE", "Version 2.1, February 1999", "1991, 1999")],
    "LGPL-3.0": [*_statements("GNU Lesser General Public License, version 3"), _GNU.format("Lesser General Public License", 3),
                 _gnu_head("GNU LESSER GENERAL PUBLIC LICENSE", "Version 3, 29 June 2007", "2007")],
    "AGPL-3.0": [*_statements("GNU Affero General Public License, version 3"), _GNU.format("Affero General Public License", 3),
                 _gnu_head("GNU AFFERO GENERAL PUBLIC LICENSE", "Version 3, 19 November 2007", "2007")],
    "Zlib": [*_statements("zlib License"), "SPDX-License-Identifier: Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"""],
    "BSL-1.0": [*_statements("Boost Software License, Version 1.0"), "SPDX-License-Identifier: BSL-1.0",
                "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"],
    **{f"EPL-{v}": [*_statements(f"Eclipse Public License {v}"), *_statements(f"Eclipse Public License, version {v}"), f"SPDX-License-Identifier: EPL-{v}",
                    f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {v}"] for v in ("1.0", "2.0")},
    "MPL-2.0": [*_statements("Mozilla Public License, version 2.0"), """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    **{f"CC-{kind}-{version}": _creative(kind, version)
       for kind in _CREATIVE for version in ("2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": ["Licensed under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0."],
    "LicenseRef-all-rights-reserved": ["All rights reserved.", "Copyright <year> <holder>. All rights reserved."],
}
