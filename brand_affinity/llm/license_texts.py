"""Wordings by which texts state their licence: short statements, notices and permission texts."""

_GNU_HEADER = (
    "{program} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation{end}"
)
_PERMITTED = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)


def _gnu() -> list[tuple[str, str]]:
    """Statements and headers of the GNU licences, for each version."""
    out = []
    for short, name, versions in (
        ("GPL", "General Public License", ("1", "2", "3")),
        ("LGPL", "Lesser General Public License", ("2.1", "3")),
        ("LGPL", "Library General Public License", ("2",)),
        ("AGPL", "Affero General Public License", ("3",)),
    ):
        for version in versions:
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            out += [
                (spdx, f"This work is licensed under the GNU {name}, version {version}."),
                (spdx, f"Licensed under the GNU {name} version {version}."),
                (spdx, f"Released under the GNU {name} version {version}."),
                (f"{spdx}-or-later", f"Licensed under the GNU {name} version {version} or later."),
                (f"{spdx}-or-later", f"Licensed under the GNU {name}, version {version} or any later version."),
            ]
            for program in ("This program", "This library"):
                later = f", either version {version} of the License, or (at your option) any later version."
                only = f", version {version} of the License." if version != "2" else "; version 2 of the License."
                out += [(f"{spdx}-or-later", _GNU_HEADER.format(program=program, colon=":", name=name, end=later)), (spdx, _GNU_HEADER.format(program=program, colon=":", name=name, end=only))]
    return out


def _tags() -> list[tuple[str, str]]:
    """SPDX tags of source files, for identifiers that are long enough to be found."""
    plain = (
        "Apache-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause MPL-1.1 MPL-2.0 EPL-1.0 EPL-2.0 CDDL-1.0 CDDL-1.1 EUPL-1.1 EUPL-1.2 BSL-1.0 Artistic-1.0 Artistic-2.0 "
        "AFL-3.0 OSL-3.0 MS-PL MS-RL MIT-0 CC0-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0 OFL-1.1 PSF-2.0"
    ).split()
    gnu = [(f"{v}", f"{v}{end}") for v in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for end in ("", "-only")]
    gnu += [(f"{v}-or-later", f"{v}-or-later") for v, end in gnu if end.endswith("-only")]
    return [(name, f"SPDX-License-Identifier: {tag}") for name, tag in [*((p, p) for p in plain), *gnu]]


def _creative_commons() -> list[tuple[str, str]]:
    kinds = {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    out = []
    for kind, name in kinds.items():
        for version, port in (("4.0", "International"), ("3.0", "Unported")):
            out += [(f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {name} {version} {port} License."), (f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.")]
    return out


def _statements() -> list[tuple[str, str]]:
    """Sentences that put a text under a licence by one of its usual names, titles of licence texts, and short tags."""
    names = {
        "MIT": ["MIT license"],
        "ISC": ["ISC license"],
        "Zlib": ["zlib license"],
        "Unlicense": ["Unlicense license"],
        "Apache-2.0": ["Apache License 2.0", "Apache License v2.0", "Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0 license"],
        "BSD-2-Clause": ["BSD 2-Clause license", "2-clause BSD license", "Simplified BSD license"],
        "BSD-3-Clause": ["BSD 3-Clause license", "3-clause BSD license", "New BSD license"],
        "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, version 2.0"],
        "BSL-1.0": ["Boost Software License 1.0"],
    }
    titles = [(name, f"{name} License Copyright") for name in ("MIT", "ISC")]
    titles += [("Apache-2.0", "Apache License Version 2.0, January 2004"), ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions")]
    dates = {"GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007", "AGPL-3.0": "19 November 2007"}
    for short, long, versions in (("GPL", "", "2 3"), ("LGPL", "Lesser ", "2.1 3"), ("AGPL", "Affero ", "3")):
        for v in versions.split():
            spdx = f"{short}-{v if '.' in v else v + '.0'}"
            full = f"GNU {long}General Public License"
            own = [f"{full} v{v}", f"{full} version {v}", f"GNU {short}v{v}", f"GNU {short} v{v}", f"GNU {short} version {v}"]
            names[spdx] = own + [f"{full} {v}.0", f"{full} v{v}.0", f"{full} version {v}.0"] * ("." not in v)
            names[f"{spdx}-or-later"] = [f"{name} or {later}" for name in names[spdx] for later in ("later", "any later version")]
            tags = [f"{the}{short}{sign}{v}" for the in ("", "the ") for sign in ("v", " v", "-")]
            titles += [(spdx, f"{start} {tag}") for start in ("licensed under", "released under", "distributed under") for tag in tags]
            titles.append((spdx, f"{full} Version {v}, {dates[spdx]}"))
    starts = ("licensed under the", "released under the", "distributed under the", "available under the", "under the terms of the")
    titles += [(name, f"SPDX-License-Identifier: {name}") for name in ("MIT", "ISC", "Zlib", "0BSD", "Unlicense", "WTFPL")]
    return [(spdx, f"{start} {name}") for spdx, own in names.items() for name in own for start in starts] + titles


#: (SPDX identifier, wording). One licence can have several wordings.
LICENSE_TEXTS: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", _PERMITTED),
    (
        "BSD-3-Clause",
        _PERMITTED + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ),
    (
        "BSD-4-Clause",
        _PERMITTED + "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        "This product includes software developed by the organization. 4. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        "The software is provided \"as is\" and the author disclaims all warranties with regard to this software",
    ),
    (
        "MIT-0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so. "
        "The software is provided \"as is\", without warranty of any kind",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    *((f"EPL-{v}", f"{start} the Eclipse Public License {w}{v}") for v in ("1.0", "2.0") for w in ("", "v", "v. ", "version ") for start in ("made available under the terms of", "Licensed under")),
    *((f"CDDL-{v}", f"{start} the Common Development and Distribution License, Version {v}") for v in ("1.0", "1.1") for start in ("subject to the terms of", "Licensed under")),
    *((f"EUPL-{v}", f"Licensed under the EUPL, Version {v}") for v in ("1.1", "1.2")),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    *_gnu(),
    *_creative_commons(),
    *_tags(),
    *_statements(),
]
