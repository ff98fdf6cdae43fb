"""Templates for standard licence notices and names, with the key phrases required for a match."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice and its required ``key_phrases``, which default to the whole text.

    Matches of a ``base`` template are counted and are never suppressed by a longer match.
    """

    label: str
    text: str
    key_phrases: Sequence[str] = ()
    base: bool = False


BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY", base=True),
    LicenseTemplate("gpl", "General Public License", base=True),
    LicenseTemplate("reserved", "All rights reserved", base=True),
)

# Creative Commons conditions beyond attribution, with their spellings across licence versions.
_CONDITIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "sa": ("ShareAlike", "Share Alike"),
}
_CREATIVE_COMMONS = ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")


def _creative_commons_names(code: str) -> list[str]:
    """Return a licence's URL and titles, plus its short name unless that is a base phrase."""
    conditions = [_CONDITIONS[part] for part in code.split("-")[1:]]
    titles = map("-".join, product(["Creative Commons Attribution"], *conditions))
    return [f"creativecommons.org/licenses/{code}", *titles] + [f"CC {code}"] * bool(
        conditions
    )


def _gpl_names(version: int) -> list[str]:
    suffixes = (f"version {version}", f"v{version}")
    titles = map(" ".join, product(("GNU General Public License", "GPL"), suffixes))
    return [*titles, f"GPLv{version}", f"Identifier: GPL-{version}.0"]


# Known aliases for each licence.
_NAMES = {
    "agpl": ("Affero General Public License", "AGPLv3", "Identifier: AGPL"),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Identifier: Apache-2.0",
    ),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD"),
    "bsd-3-clause": ("BSD 3-Clause", "3-Clause BSD"),
    "bsl-1.0": ("Boost Software License", "Identifier: BSL-1.0"),
    **{f"cc-{code}": _creative_commons_names(code) for code in _CREATIVE_COMMONS},
    "cc0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero"),
    "epl": ("Eclipse Public License", "Identifier: EPL"),
    "eupl": ("European Union Public Licence", "Identifier: EUPL"),
    "gfdl": ("GNU Free Documentation License", "Identifier: GFDL"),
    "gpl-2.0": _gpl_names(2),
    "gpl-3.0": _gpl_names(3),
    "isc": ("ISC License", "SPDX-License-Identifier: ISC"),
    "lgpl": (
        "Lesser General Public License",
        "Library General Public License",
        "Identifier: LGPL",
    ),
    "mit": ("MIT License", "MIT Licence", "SPDX-License-Identifier: MIT"),
    "mpl-2.0": (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "Identifier: MPL-2.0",
    ),
}

_GPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation, either version "
    "{} of the License, or (at your option) any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_PHRASES = ("in source and binary forms", "must retain", "must reproduce")

# Opening text of the standard notice that each licence asks authors to include with their work.
_NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "except in compliance"),
    ),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS, _BSD_PHRASES),
    LicenseTemplate(
        "bsd-3-clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        (*_BSD_PHRASES, "endorse or promote"),
    ),
    LicenseTemplate(
        "gpl-2.0", _GPL_NOTICE.format(2), ("GNU General Public", "version 2")
    ),
    LicenseTemplate(
        "gpl-3.0", _GPL_NOTICE.format(3), ("GNU General Public", "version 3")
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = (
    *BASE_PHRASES,
    *(
        LicenseTemplate(label, name)
        for label, names in _NAMES.items()
        for name in names
    ),
    *_NOTICES,
)
