"""Names and notices of common licenses, and the synthetic training sentences generated from them."""

from collections.abc import Iterator
from random import Random

UNKNOWN = "unknown"

# Family -> SPDX identifier -> license aliases. Unversioned names map to unversioned identifiers.
_NAMES = {
    "mit": {"MIT": ["MIT License", "Expat License"]},
    "apache": {
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0",
        ],
        "Apache": ["Apache License"],
    },
    "bsd": {
        "BSD-2-Clause": ["BSD 2-Clause", "2-clause BSD", "Simplified BSD License"],
        "BSD-3-Clause": ["BSD 3-Clause", "3-clause BSD", "New BSD License"],
        "BSD": ["BSD License", "BSD-style license"],
    },
    "isc": {"ISC": ["ISC License"]},
    "mpl": {
        "MPL-2.0": [
            "Mozilla Public License, v. 2.0",
            "Mozilla Public License 2.0",
            "MPL 2.0",
        ]
    },
    "epl": {
        "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
        "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    },
    "boost": {
        "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License"]
    },
    "gfdl": {"GFDL": ["GNU Free Documentation License", "GNU FDL"]},
    "odbl": {"ODbL-1.0": ["Open Database License", "ODbL 1.0"]},
    "public-domain": {
        "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
        "Unlicense": ["Unlicense"],
    },
}

# GNU license abbreviation -> (full name, versions).
_GNU = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}

# Creative Commons license elements, their combinations, and the versions in use.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]

# Names that can also refer to a university, a web server, an operating system or a consortium.
AMBIGUOUS_NAMES = ["MIT", "Apache", "Apache 2.0", "BSD", "ISC"]

# Phrases that count as a declaration on their own, mapped to (family, identifier).
SHORT_NOTICES = {
    "dedicated to the public domain": ("public-domain", "Public-Domain"),
    "All rights reserved": ("proprietary", "All-Rights-Reserved"),
}

# (family, identifier, distinctive passage from the license text).
PASSAGES = [
    (
        "mit",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "apache",
        "Apache-2.0",
        "You may not use this file except in compliance with the License",
    ),
    ("apache", "Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "bsd",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    (
        "isc",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    (
        "public-domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    (
        "proprietary",
        "All-Rights-Reserved",
        "No part of this publication may be reproduced without written permission",
    ),
]

# Templates for sentences that declare a license by name.
_DECLARATION_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}; see the LICENSE file for details.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by the {}.",
    "Copyright (c) the authors. Published under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "{}",
    "You may use it under the {}, at your option.",
    "It is not for sale, and is provided under the {} without any warranty.",
    "This is a {}-licensed library.",
    "We offer the data and the documentation under {}.",
]
_MULTI_LICENSE_TEMPLATES = [
    "Licensed under {} or {} or {}.",
    "The code is under the {}, the text under {} and the rest under the {}.",
]

# Templates that mention a license without declaring it, followed by templates that wrap a passage.
_MENTION_TEMPLATES = [
    "This file is not licensed under the {}.",
    "It was never released under {}.",
    "We no longer use the {}.",
    "What is the difference between {} and the others?",
    "Lawyers have long debated whether the {} holds in court.",
    "He wrote an essay about the history of the {}.",
    "We moved our machines to {} last week.",
]
_CONTEXT_TEMPLATES = [
    "{}.",
    "Copyright (c) the authors. {}.",
    "{}; see the LICENSE file for details.",
    "Legal terms: {}.",
]

# Negative examples: template values that name no known license, and sentences that only resemble a declaration.
_OTHER_NAMES = [
    "usual terms",
    "company's own license",
    "site license, version 2.0",
    "public license",
    "same conditions",
]
_HARD_NEGATIVES = [
    "She studied at MIT before she got her driving license.",
    "The Apache web server, version 2.0, was released long ago.",
    "The general public may use the park free of charge.",
    "Human rights apply to all, and seats are reserved.",
    "A gnu is a lesser known animal.",
    "The report was sent with a copy (cc) by the clerk.",
    "BSD and GNU systems share a lot of source code.",
    "Mozilla published version 3 of the program.",
    "The House of Commons praised the creative work and its attribution.",
    "The domain is public, but the file is not.",
]


def _iter_named_licenses() -> Iterator[tuple[str, str, str]]:
    for family, licenses in _NAMES.items():
        yield from (
            (family, identifier, name)
            for identifier, aliases in licenses.items()
            for name in aliases
        )
    for short_name, (full_name, versions) in _GNU.items():
        yield from (
            (short_name.lower(), short_name, name)
            for name in (full_name, f"GNU {short_name}")
        )
        for version in versions:
            identifier = f"{short_name}-{float(version)}"
            aliases = (
                f"{full_name}, version {version}",
                f"{full_name} v{version}",
                f"{short_name}v{version}",
                f"{short_name} v{version}",
            )
            header_alias = f"{full_name} as published by the Free Software Foundation, either version {version}"
            yield from (
                (short_name.lower(), identifier, name)
                for name in (*aliases, header_alias, identifier)
            )
    for kind in _CC_KINDS:
        family, expanded_kind = f"cc-{kind.lower()}", "-".join(
            map(_CC_ELEMENTS.get, kind.split("-"))
        )
        for name in (
            f"CC {kind}",
            f"Creative Commons {expanded_kind}",
            f"creativecommons.org/licenses/{kind}",
        ):
            yield family, f"CC-{kind}", name
            yield from (
                (family, f"CC-{kind}-{version}", f"{name} {version}")
                for version in _CC_VERSIONS
            )


def names() -> list[tuple[str, str, str]]:
    """Return (family, identifier, phrase) for every known license name, identifier and short notice."""
    identifiers = dict.fromkeys(
        (family, spdx, spdx) for family, spdx, _ in _iter_named_licenses()
    )
    return [
        *_iter_named_licenses(),
        *identifiers,
        *((*license_info, notice) for notice, license_info in SHORT_NOTICES.items()),
    ]


def build_training_sentences() -> list[tuple[str, int, str]]:
    """Generate training examples as (family, template index, text) tuples.

    A multi-license sentence yields one example per license. Long passages are augmented with random word dropout.
    """
    rng = Random(0)
    templates = [
        *_DECLARATION_TEMPLATES,
        *_MULTI_LICENSE_TEMPLATES,
        *_MENTION_TEMPLATES,
        *_CONTEXT_TEMPLATES,
        *_HARD_NEGATIVES,
    ]
    known_names = [
        (family, name) for family, _, name in names() if name not in SHORT_NOTICES
    ]
    unknown_names = [(UNKNOWN, name) for name in _OTHER_NAMES]
    # Oversample ambiguous names: only adjacent words identify them as licenses, so those bigrams need more examples.
    ambiguous_names = [
        (family, name) for family, name in known_names if name in AMBIGUOUS_NAMES
    ] * 6
    examples = [
        (family, template, [name])
        for family, name in known_names + ambiguous_names + unknown_names
        for template in _DECLARATION_TEMPLATES
    ]
    for template in _MULTI_LICENSE_TEMPLATES * 60:
        sampled_names = rng.sample(known_names, 3)
        examples += [
            (family, template, [name for _, name in sampled_names])
            for family, _ in sampled_names
        ]
    examples += [
        (UNKNOWN, template, [name])
        for template in _MENTION_TEMPLATES
        for _, name in rng.sample(known_names, 20)
    ]
    for family, _, passage in [
        *PASSAGES,
        *((*license_info, notice) for notice, license_info in SHORT_NOTICES.items()),
    ]:
        words = passage.split()
        for template in _CONTEXT_TEMPLATES * 3:
            sampled_words = [
                word for word in words if len(words) < 8 or rng.random() < 0.9
            ]
            examples.append((family, template, [" ".join(sampled_words)]))
    examples += [(UNKNOWN, sentence, []) for sentence in _HARD_NEGATIVES * 4]
    return [
        (family, templates.index(template), template.format(*values))
        for family, template, values in examples
    ]
