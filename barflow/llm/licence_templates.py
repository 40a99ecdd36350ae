"""Text templates for detecting common licences, keyed by SPDX identifier.

Each entry has the short notices and passages used in file headers, plus the full text from `licence_texts`. The six
Creative Commons 4.0 licences share most of their text, so they are distinguished by their titles and notices.
To detect other licences, pass a mapping with the same structure to the scan.
"""

import re
from importlib.resources import files

_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)


def _build_gnu_notices(name: str, version: str, release_date: str) -> list[str]:
    return [
        f"Licensed under the GNU {name}, version {version}.",
        f"GNU {name} Version {version}, {release_date}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version.",
    ]


def _build_creative_commons_notices(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License",
    ]


def _load_full_texts() -> dict[str, str]:
    texts_dir = files(__package__) / "licence_texts"
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in texts_dir.iterdir()
    }
    return texts | {
        "AGPL-3.0": _derive_agpl_text(texts["GPL-3.0"]),
        "LGPL-2.0": _derive_lgpl2_text(texts["LGPL-2.1"]),
    }


def _derive_lgpl2_text(lgpl21_text: str) -> str:
    """Approximate the LGPL-2.0 text from LGPL-2.1, which differs mainly in name."""
    return (
        re.sub("(?i)lesser", "Library", lgpl21_text)
        .replace("2.1", "2")
        .replace("February 1999", "June 1991")
    )


def _derive_agpl_text(gpl_text: str) -> str:
    """Derive the AGPL text from the GPL by changing the name and section 13, so AGPL files are not detected as GPL."""
    section_13 = (
        "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision "
        "of this License, if you modify the Program, your modified version must prominently offer all users "
        "interacting with it remotely through a computer network (if your version supports such interaction) an "
        "opportunity to receive the Corresponding Source of your version by providing access to the Corresponding "
        "Source from a network server at no charge, through some standard or customary means of facilitating copying "
        "of software. This Corresponding Source shall include the Corresponding Source for any work covered by "
        "version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph."
    )
    renamed_text = re.sub(r"(?i)GNU(?=\s+General)", "GNU Affero", gpl_text).replace(
        "29 June 2007", "19 November 2007"
    )
    return renamed_text.replace(
        "13. Use with the GNU Affero General Public License.", section_13
    )


_PASSAGES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD_TEXT],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ],
    "GPL-2.0": _build_gnu_notices("General Public License", "2", "June 1991"),
    "GPL-3.0": _build_gnu_notices("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": _build_gnu_notices("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _build_gnu_notices(
        "Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_notices(
        "Lesser General Public License", "3", "29 June 2007"
    ),
    "AGPL-3.0": _build_gnu_notices(
        "Affero General Public License", "3", "19 November 2007"
    ),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": [
        "Creative Commons CC0 1.0 Universal",
        "Dedicated to the public domain under CC0 1.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
_FULL_TEXTS = _load_full_texts()
TEMPLATES = {
    name: [*passages, _FULL_TEXTS[name]] if name in _FULL_TEXTS else passages
    for name, passages in _PASSAGES.items()
}

# Many licensed files also contain this phrase, so it is only a fallback for when no other licence matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
