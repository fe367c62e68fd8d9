"""Text templates for common licences, keyed by SPDX identifier.

Each licence has short notices that reference it, plus its standard header or operative text.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. The
Software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""


def _notice_templates(*names: str) -> list[str]:
    formats = (
        "Licensed under {}.",
        "This work is licensed under {}.",
        "Released under {}.",
    )
    return [fmt.format(name) for name in names for fmt in formats]


def _gnu_templates(title: str, version: str) -> list[str]:
    header = f"""
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {title} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version. This program is distributed in the hope that it
    will be useful, but without any warranty; without even the implied warranty of merchantability
    or fitness for a particular purpose. See the GNU {title} for more details.
    """
    name = f"GNU {title}, version {version}"
    return [header, name, *_notice_templates(f"the {name}")]


def _creative_commons_templates(code: str, title: str) -> list[str]:
    return _notice_templates(
        f"CC {code} 4.0", f"a Creative Commons {title} 4.0 International License"
    )


TEMPLATES = {
    "MIT": [_MIT, "The MIT License", *_notice_templates("the MIT License")],
    "ISC": [_ISC, *_notice_templates("the ISC License")],
    "BSD-2-Clause": [
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
        *_notice_templates("the BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
        *_notice_templates("the BSD 3-Clause License"),
    ],
    "Apache-2.0": [
        _APACHE_HEADER,
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        *_notice_templates("the Apache License, Version 2.0"),
    ],
    "MPL-2.0": [
        _MOZILLA_HEADER,
        *_notice_templates("the Mozilla Public License, Version 2.0"),
    ],
    "GPL-2.0": _gnu_templates("General Public License", "2"),
    "GPL-3.0": _gnu_templates("General Public License", "3"),
    "LGPL-2.1": _gnu_templates("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_templates("Affero General Public License", "3"),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": _notice_templates("the CC0 1.0 Universal Public Domain Dedication"),
    "Unlicense": [_UNLICENSE],
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
}
