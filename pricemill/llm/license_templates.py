"""Notice templates for common licences and full texts for the long ones, keyed by SPDX identifier."""

from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for "
    "more details."
)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# (SPDX identifier, licence name as it appears in a one-line notice) pairs.
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"the {name}, version {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code, _ in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {name} 4.0 International License")
        for code, name in _CREATIVE_COMMONS
    ),
)

_NOTICES = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    ("BSD-2-Clause", _BSD_TERMS),
    (
        "BSD-3-Clause",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (spdx, _GNU_NOTICE.format(name=name, version=version))
        for spdx, name, version in _GNU_LICENSES
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)

# (SPDX identifier, template text) pairs.
TEMPLATES = (
    *_NOTICES,
    *(
        (spdx, f"{verb} under {name}.")
        for spdx, name in _LICENSE_NAMES
        for verb in ("This work is licensed", "Released")
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_LICENSE_NAMES)),
)

# Licences whose files consist mostly of another licence's full text, as (base, variant, distinguishing title).
VARIANTS = (
    (
        "GPL-3.0",
        "AGPL-3.0",
        "GNU Affero General Public License, Version 3, 19 November 2007",
    ),
    (
        "GPL-3.0",
        "LGPL-3.0",
        "GNU Lesser General Public License, Version 3, 29 June 2007",
    ),
    *(
        (
            "CC-BY-SA-4.0",
            f"CC-{code}-4.0",
            f"Creative Commons {name} 4.0 International Public License",
        )
        for code, name in _CREATIVE_COMMONS
    ),
)


def load_full_license_texts() -> list[tuple[str, str]]:
    """Load (SPDX identifier, full text) pairs for the licences that are much longer than their notices."""
    entries = (
        entry
        for entry in (files(__package__) / "license_texts").iterdir()
        if entry.name.endswith(".txt")
    )
    return sorted(
        (entry.name.removesuffix(".txt"), entry.read_text(encoding="utf-8"))
        for entry in entries
    )
