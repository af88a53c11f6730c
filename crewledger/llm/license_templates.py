"""Templates for common licences, keyed by SPDX identifier: standard notices and text excerpts."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {name} as published by the Free Software Foundation, either version {version} of the"
    " License, or (at your option) any later version."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer. 2."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)


def _build_gnu_templates(
    short_name: str, full_name: str, version: str, work: str = "program"
) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {full_name}, version {version}",
        f"Licensed under the GNU {short_name} v{version}",
        _GNU_NOTICE.format(work=work, name=full_name, version=version),
    )


def _build_creative_commons_templates(
    short_name: str, full_name: str
) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short_name} 4.0",
        f"This work is licensed under a Creative Commons {full_name} 4.0 International License",
    )


TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. Unless required by applicable law or agreed to in"
        ' writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", _BSD_CONDITIONS),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL-2.0": _build_gnu_templates("GPL", "General Public License", "2"),
    "GPL-3.0": _build_gnu_templates("GPL", "General Public License", "3"),
    "LGPL-2.1": _build_gnu_templates(
        "LGPL", "Lesser General Public License", "2.1", "library"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "LGPL", "Lesser General Public License", "3", "library"
    ),
    "AGPL-3.0": _build_gnu_templates("AGPL", "Affero General Public License", "3"),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved",),
}
