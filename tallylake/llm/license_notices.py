"""Standard notices and opening grant clauses of common licences, with their SPDX identifiers."""

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A licence identifier and one variant of its notice text."""

    license: str
    wording: str


_GNU_NAMES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version {} of the License, or "
    "(at your option) any later version."
)
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_SHORT_NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "ISC": "the ISC License",
    "MPL-2.0": "the Mozilla Public License 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    **{
        name: f"the {title}, version {version}"
        for name, (title, version) in _GNU_NAMES.items()
    },
    **{f"CC-{terms}-4.0": f"CC {terms} 4.0" for terms in _CREATIVE_COMMONS_NAMES},
}

NOTICES = (
    *(
        LicenseNotice(name, f"Licensed under {title}.")
        for name, title in _SHORT_NAMES.items()
    ),
    *(
        LicenseNotice(name, _GNU_HEADER.format(*parts))
        for name, parts in _GNU_NAMES.items()
    ),
    *(
        LicenseNotice(
            f"CC-{terms}-4.0",
            f"This work is licensed under a Creative Commons {title} 4.0 International License.",
        )
        for terms, title in _CREATIVE_COMMONS_NAMES.items()
    ),
    LicenseNotice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseNotice(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    LicenseNotice("BSD-2-Clause", _BSD_GRANT),
    LicenseNotice(
        "BSD-3-Clause",
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ),
    LicenseNotice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseNotice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseNotice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseNotice("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Keyword pattern that matches every notice above. Valid in both RE2 and Python's `re`.
LICENSE_HINT_PATTERN = (
    r"(?i)licen[cs]e|copyright|rights\W+reserved|public\W+domain|\bcc(?:0|\W+by)"
)

# Maps words that are interchangeable in a notice to their canonical form.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "library": "program",
    "v": "version",
}

# Words whose presence or absence changes the licence terms or identifies a different licence.
SIGNIFICANT_WORDS = frozenset(
    "not no never non only without except unless prohibited commercial noncommercial "
    "noderivatives sharealike nc nd sa lesser affero mit isc bsd apache mozilla gnu cc cc0".split()
)
