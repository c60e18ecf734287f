"""Templates for the licence names and notices that the licence scan detects."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """Reference text that identifies a licence. Matching is fuzzy, but key phrases must match exactly."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...]


def _make_phrase_template(label: str, phrase: str) -> LicenceTemplate:
    return LicenceTemplate(phrase.lower(), label, phrase, (phrase,))


# The three licence names for which every occurrence is counted.
BASE_TEMPLATES = (
    _make_phrase_template("mit", "MIT License"),
    _make_phrase_template("apache", "Apache License"),
    _make_phrase_template("gpl", "General Public License"),
)

# Additional licence names.
_NAME_TEMPLATES = (
    _make_phrase_template("lgpl", "Lesser General Public License"),
    _make_phrase_template("agpl", "Affero General Public License"),
    _make_phrase_template("mpl", "Mozilla Public License"),
    _make_phrase_template("epl", "Eclipse Public License"),
    _make_phrase_template("bsd", "BSD License"),
    _make_phrase_template("isc", "ISC License"),
    _make_phrase_template("cc0", "CC0 1.0"),
    _make_phrase_template("all-rights-reserved", "All rights reserved"),
)

# SPDX identifiers used in source file headers, keyed by label.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache": "Apache",
    "gpl": "GPL",
    "lgpl": "LGPL",
    "agpl": "AGPL",
    "mpl": "MPL",
    "epl": "EPL",
    "bsd": "BSD",
    "isc": "ISC",
}

# The opening sentences of the standard licence notices, as officially published.
_NOTICE_TEMPLATES = (
    LicenceTemplate(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "apache notice",
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
        ("apache", "except in compliance"),
    ),
    LicenceTemplate(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        ("gnu general public", "free software foundation"),
    ),
    LicenceTemplate(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "are permitted provided"),
    ),
    LicenceTemplate(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    LicenceTemplate(
        "zlib notice",
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications,"
        " and to alter it and redistribute it freely, subject to the following restrictions",
        ("permission is granted to anyone", "redistribute it freely"),
    ),
    LicenceTemplate(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

# Creative Commons licences (abbreviation to full name) and the versions in use.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

TEMPLATES = (
    *BASE_TEMPLATES,
    *_NAME_TEMPLATES,
    *(
        _make_phrase_template(label, f"SPDX-License-Identifier: {identifier}")
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ),
    *_NOTICE_TEMPLATES,
    *(
        _make_phrase_template(f"cc-{abbreviation.lower()}", f"{name} {version}")
        for abbreviation, full_name in _CREATIVE_COMMONS_NAMES.items()
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
)
