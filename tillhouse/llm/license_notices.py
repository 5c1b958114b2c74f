"""Standard licence notice templates: one-line statements and official notices.

Licences are named by their SPDX identifiers, without the "-only" or "-or-later" suffix.
"""

# The names used for each licence in one-line statements.
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "GPL-2.0": [
        "the GNU General Public License, version 2",
        "the GNU General Public License v2",
    ],
    "GPL-3.0": [
        "the GNU General Public License, version 3",
        "the GNU General Public License v3",
    ],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
}
_NOTICE_PREFIXES = ("under", "under the terms of")

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {family} Public License as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version."""
_BSD_NOTICE = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# The opening text of each licence's official notice.
_OFFICIAL_NOTICES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": f"""{_BSD_NOTICE}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_NOTICE.format(family="General", version="2"),
    "GPL-3.0": _GNU_NOTICE.format(family="General", version="3"),
    "LGPL-2.1": _GNU_NOTICE.format(family="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_NOTICE.format(family="Lesser General", version="3"),
    "AGPL-3.0": _GNU_NOTICE.format(family="Affero General", version="3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

STANDARD_NOTICES = [
    *(
        (license, f"{prefix} {name}")
        for license, names in _NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *_OFFICIAL_NOTICES.items(),
]
