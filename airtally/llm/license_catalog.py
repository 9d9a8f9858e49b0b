"""Catalog of known licence sentences and ordered matching rules for the licence scanner."""

from dataclasses import dataclass, replace

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseRule:
    """A sequence of sentence ids that identifies a licence. A `?` suffix marks an id as optional."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Sentences from public licence texts and standard file headers, keyed by sentence id.
_LICENSE_TEXT_SENTENCES = {
    "reserved": "All rights reserved.",
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        this software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "mit-notice": """The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
    "isc-grant": """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "bsd-grant": """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met:""",
    "bsd-source": """Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
    "bsd-binary": """Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    "bsd-endorse": """Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    "apache-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License.""",
    "mpl-header": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

# SPDX identifier, name, version and category of the GNU licences, which share a header template.
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2", "copyleft"),
    ("GPL-3.0", "General", "3", "copyleft"),
    ("LGPL-2.1", "Lesser General", "2.1", "weak_copyleft"),
    ("LGPL-3.0", "Lesser General", "3", "weak_copyleft"),
    ("AGPL-3.0", "Affero General", "3", "copyleft"),
)
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {} Public License as published by the Free Software Foundation, either version
    {} of the License, or (at your option) any later version."""

# Code, name and category of the Creative Commons licences, and their versions.
_CC_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)
_CC_VERSIONS = ("3.0", "4.0")

# SPDX identifier, category and full name of every licence detectable from a one-line notice.
_NAMED_LICENSES = (
    ("CC0-1.0", "public_domain", "CC0"),
    ("Unlicense", "public_domain", "Unlicense"),
    ("MIT", "permissive", "MIT"),
    ("ISC", "permissive", "ISC"),
    ("BSD-2-Clause", "permissive", "2-Clause BSD"),
    ("BSD-3-Clause", "permissive", "3-Clause BSD"),
    ("Apache-2.0", "permissive", "Apache License, Version 2.0"),
    ("MPL-2.0", "weak_copyleft", "Mozilla Public License, Version 2.0"),
    *(
        (spdx, category, f"GNU {name} Public License, version {version}")
        for spdx, name, version, category in _GNU_LICENSES
    ),
    *(
        (f"CC-{code}-{version}", category, f"Creative Commons {name} {version}")
        for code, name, category in _CC_LICENSES
        for version in _CC_VERSIONS
    ),
)

# Id and wording of every known sentence. Normalisation lets one entry match many variants.
SENTENCES = (
    *_LICENSE_TEXT_SENTENCES.items(),
    *(
        (f"{spdx}-header", _GNU_HEADER.format(name, version))
        for spdx, name, version, _ in _GNU_LICENSES
    ),
    *(
        (f"{spdx}-notice", f"Licensed under the {wording}.")
        for spdx, _, name in _NAMED_LICENSES
        for wording in (spdx, name)
    ),
)

# The first matching rule at each sentence is used, so longer and more specific rules come first.
_GRANT_RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")
    ),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("ISC", "permissive", ("isc-grant",)),
    LicenseRule("Apache-2.0", "permissive", ("apache-header",)),
    LicenseRule("MPL-2.0", "weak_copyleft", ("mpl-header",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense",)),
    *(
        LicenseRule(spdx, category, (f"{spdx}-header",))
        for spdx, _, _, category in _GNU_LICENSES
    ),
    *(
        LicenseRule(spdx, category, (f"{spdx}-notice",))
        for spdx, category, _ in _NAMED_LICENSES
    ),
)

# "All rights reserved" often precedes an open licence, so it counts as proprietary only on its own.
RULES = (
    *(replace(rule, sentences=("reserved?", *rule.sentences)) for rule in _GRANT_RULES),
    LicenseRule("all-rights-reserved", "proprietary", ("reserved",)),
)
