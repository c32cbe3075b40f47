"""Templates for standard license notices, labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


class NoticeTemplate(NamedTuple):
    """A notice template. Matches must include ``key_words``, which distinguish similar templates."""

    license: str
    terms: str
    text: str
    key_words: str = ""


def _build_gnu_notices(
    license_id: str, name: str, version: str
) -> list[NoticeTemplate]:
    title = f"GNU {name} Public License"
    header = (
        f"you can redistribute it and/or modify it under the terms of the {title} as published by"
        f" the Free Software Foundation, either version {version} of the License"
    )
    key_words = f"GNU {name} {version}"
    return [
        NoticeTemplate(
            license_id, "copyleft", f"under the {title}, version {version}", key_words
        ),
        NoticeTemplate(license_id, "copyleft", header, key_words),
    ]


def _build_creative_commons_notices(
    code: str, name: str, category: str
) -> list[NoticeTemplate]:
    return [
        NoticeTemplate(
            f"CC-{code}-{version}",
            category,
            f"{prefix} {title} {version}",
            f"{title} {version}",
        )
        for version in ("3.0", "4.0")
        for prefix, title in (("CC", code), ("Creative Commons", name))
    ]


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

_TEXT_NOTICES = (
    NoticeTemplate("MIT", "permissive", "under the MIT License", "MIT"),
    NoticeTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    NoticeTemplate(
        "Apache-2.0", "permissive", "under the Apache License, Version 2.0", "Apache 2"
    ),
    NoticeTemplate(
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    NoticeTemplate(
        "BSD-2-Clause", "permissive", "under the BSD 2-Clause License", "BSD 2"
    ),
    NoticeTemplate("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    NoticeTemplate(
        "BSD-3-Clause", "permissive", "under the BSD 3-Clause License", "BSD 3"
    ),
    NoticeTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
        "endorse",
    ),
    NoticeTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    NoticeTemplate(
        "MPL-2.0",
        "copyleft",
        "under the Mozilla Public License, Version 2.0",
        "Mozilla 2",
    ),
    NoticeTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2",
    ),
    NoticeTemplate(
        "GPL-1.0-or-later", "copyleft", "under the GNU General Public License", "GNU"
    ),
    *_build_gnu_notices("GPL-2.0", "General", "2"),
    *_build_gnu_notices("GPL-3.0", "General", "3"),
    *_build_gnu_notices("LGPL-2.1", "Lesser General", "2.1"),
    *_build_gnu_notices("LGPL-3.0", "Lesser General", "3"),
    *_build_gnu_notices("AGPL-3.0", "Affero General", "3"),
    *_build_creative_commons_notices("BY", "Attribution", "permissive"),
    *_build_creative_commons_notices("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives", "restricted"
    ),
    *_build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial", "restricted"
    ),
    *_build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    NoticeTemplate("CC0-1.0", "public_domain", "CC0 1.0"),
    NoticeTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    NoticeTemplate(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved"
    ),
)
_SPDX_NOTICES = tuple(
    NoticeTemplate(
        license_id,
        category,
        f"SPDX-License-Identifier: {license_id}",
        f"SPDX {license_id}",
    )
    for license_id, category in dict.fromkeys(notice[:2] for notice in _TEXT_NOTICES)
)

NOTICES = _TEXT_NOTICES + _SPDX_NOTICES
