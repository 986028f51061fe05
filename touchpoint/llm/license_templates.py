"""Notice templates recognized by the license scanner, with their SPDX identifiers."""

from dataclasses import dataclass

PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED = TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One ``wording`` of a license. ``terms`` is one of ``TERMS`` (least to most restrictive)."""

    license: str
    terms: str
    wording: str


# SPDX identifier -> (terms, aliases used in license notices).
_LICENSES = {
    "MIT": (PERMISSIVE, ["the MIT License"]),
    "ISC": (PERMISSIVE, ["the ISC License"]),
    "BSD-2-Clause": (PERMISSIVE, ["the BSD 2-Clause License"]),
    "BSD-3-Clause": (PERMISSIVE, ["the BSD 3-Clause License"]),
    "Apache-2.0": (
        PERMISSIVE,
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "MPL-2.0": (COPYLEFT, ["the Mozilla Public License, v. 2.0"]),
    "GPL-2.0": (COPYLEFT, ["the GNU General Public License, version 2", "the GPLv2"]),
    "GPL-3.0": (COPYLEFT, ["the GNU General Public License, version 3", "the GPLv3"]),
    "LGPL-2.1": (COPYLEFT, ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": (COPYLEFT, ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": (COPYLEFT, ["the GNU Affero General Public License, version 3"]),
    "Unlicense": (PUBLIC_DOMAIN, ["the Unlicense"]),
    "CC0-1.0": (PUBLIC_DOMAIN, ["CC0 1.0"]),
    "CC-BY-4.0": (PERMISSIVE, ["CC BY 4.0", "a Creative Commons Attribution 4.0"]),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    ),
    "CC-BY-ND-4.0": (
        RESTRICTED,
        ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0"],
    ),
    "CC-BY-NC-4.0": (
        RESTRICTED,
        ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0"],
    ),
    "CC-BY-NC-SA-4.0": (
        RESTRICTED,
        [
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        ],
    ),
    "CC-BY-NC-ND-4.0": (
        RESTRICTED,
        [
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
        ],
    ),
}

# Grant clauses and standard headers, as published in each license.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {}General Public License as published by the Free Software Foundation, either version {} of
    the License, or (at your option) any later version."""
_FULL_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "GPL-2.0": _GNU_HEADER.format("", "2"),
    "GPL-3.0": _GNU_HEADER.format("", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser ", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero ", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx, terms, f"{prefix} {alias}")
        for spdx, (terms, aliases) in _LICENSES.items()
        for alias in aliases
        for prefix in ("under", "under the terms of")
    ),
    *(
        LicenseTemplate(spdx, terms, f"SPDX-License-Identifier: {spdx}")
        for spdx, (terms, _) in _LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx, _LICENSES[spdx][0], text)
        for spdx, text in _FULL_LICENSE_TEXTS.items()
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", RESERVED, "All rights reserved"),
)

# Every template must contain at least one of these substrings.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "unencumbered",
    "commons",
    "gpl",
    " cc ",
    " cc0 ",
)

NEGATIONS = frozenset({"no", "non", "not", "never"})

# Like version numbers, these words distinguish licenses, so they must match the template exactly.
DISTINGUISHING_WORDS = NEGATIONS | {
    *("mit", "isc", "bsd", "apache", "mozilla", "mpl", "unlicense", "neither"),
    *("gnu", "gpl", "lgpl", "agpl", "lesser", "library", "affero"),
    *(
        "cc",
        "sa",
        "nd",
        "nc",
        "sharealike",
        "noderivatives",
        "noncommercial",
        "commercial",
    ),
}
