"""Notices and short licence texts by which texts are put under well-known licences."""

_GNU = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation{version}. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have "
    "received a copy of the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."
)
_GENERAL, _LIBRARY, _LESSER, _AFFERO = (f"{kind}General Public License" for kind in ("", "Library ", "Lesser ", "Affero "))

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
    "the following conditions:"
)
_MIT = (
    f"{_PERMISSION} The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES '
    "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
)
_TWO_CONDITIONS = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_THIRD_CONDITION = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)
_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED '
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
    "implied. See the License for the specific language governing permissions and limitations under the License."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
    "above copyright notice and this permission notice appear in all copies."
)
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."


def _gnu_notices() -> list[tuple[str, str]]:
    """The usual header of each GNU licence, whole and its first sentence alone, and the title of its text."""
    found = []
    for short, name, version, date in (
        ("GPL-1.0", _GENERAL, "1", "February 1989"), ("GPL-2.0", _GENERAL, "2", "June 1991"), ("GPL-3.0", _GENERAL, "3", "29 June 2007"),
        ("LGPL-2.0", _LIBRARY, "2", "June 1991"), ("LGPL-2.1", _LESSER, "2.1", "February 1999"),
        ("LGPL-3.0", _LESSER, "3", "29 June 2007"), ("AGPL-3.0", _AFFERO, "3", "19 November 2007"),
    ):
        work = "library" if name in (_LIBRARY, _LESSER) else "program"
        for kind, clause in (("or-later", f", either version {version} of the License, or (at your option) any later version"), ("only", f", version {version} of the License")):
            header = _GNU.format(work=work, name=name, version=clause)
            found += [(f"{short}-{kind}", header), (f"{short}-{kind}", header[: header.index(f". This {work}") + 1])]
        found += [
            (f"{short}-only", f"GNU {name} Version {version}, {date}"),
            (f"{short}-only", f"This work is licensed under the GNU {name}, version {version}."),
            (f"{short}-or-later", f"You can redistribute it and/or modify it under the terms of the GNU {name}, version {version} or any later version."),
        ]
    return found


#: (SPDX identifier, a notice in its usual words or a whole short licence text)
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE[: _APACHE.index(" You may obtain")]),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", _PERMISSION),
    ("MIT", _MIT),
    *_gnu_notices(),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", _MPL),
    ("MPL-2.0", f"{_MPL} If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD-2-Clause", _REDISTRIBUTION),
    ("BSD-2-Clause", f"{_REDISTRIBUTION} {_TWO_CONDITIONS} {_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_REDISTRIBUTION} {_TWO_CONDITIONS} {_THIRD_CONDITION} {_DISCLAIMER}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", _ISC),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "Dedicated to the public domain under the CC0 1.0 Universal license."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
)

#: Every notice above has one of these words; parts of texts without any are not compared.
CUES = r"(?i)licen[sc]e|permission|public domain|redistribut|legal code"
