"""Reference notices for identifying common licenses: standard headers, titles, short forms and SPDX tags."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    regexp_replace,
    substring_index,
    when,
)

# License family, SPDX identifier (where one exists), and notice text.
_NOTICES = [
    ("MIT", "MIT", "Released under the MIT License"),
    ("MIT", "MIT", "Licensed under the MIT License"),
    ("MIT", "MIT", "Distributed under the MIT License"),
    (
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("Apache", "Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache", "Apache-2.0", "Licensed under the Apache License 2.0"),
    (
        "Apache",
        "Apache-2.0",
        "licenses this file to You under the Apache License, Version 2.0",
    ),
    ("Apache", "Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "Zlib",
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "Artistic",
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    (
        "Artistic",
        "Artistic-2.0",
        "This license establishes the terms under which a given free software Package may be copied, modified, "
        "distributed, and/or redistributed",
    ),
    ("BSL", "BSL-1.0", "Boost Software License, Version 1.0"),
    ("PSF", "PSF-2.0", "Python Software Foundation License Version 2"),
    ("EPL", "EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL", "EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL", "EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL", "EPL-2.0", "Eclipse Public License - v 2.0"),
    (
        "MPL",
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    ("MPL", "MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC", "CC0-1.0", "CC0 1.0 Universal"),
    ("Proprietary", "All-Rights-Reserved", "All rights reserved"),
]
# GNU licenses by identifier: name, version and date as they appear in the license text.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation License", "1.3", "3 November 2008"),
}
# Templates for GNU license names, software headers and document headers.
_GNU_NAME_TEMPLATES = (
    "licensed under the GNU {name}, version {version}",
    "GNU {name} Version {version}, {date}",
)
_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the GNU {name} "
)
_GNU_SOFTWARE_HEADERS = (
    _GNU_GRANT
    + "as published by the Free Software Foundation, either version {version} of the License, or "
    "(at your option) any later version",
    _GNU_GRANT
    + "as published by the Free Software Foundation, version {version} of the License",
    _GNU_GRANT + "version {version} as published by the Free Software Foundation",
)
_GNU_DOCUMENT_HEADERS = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU {name}, "
    "Version {version} or any later version published by the Free Software Foundation",
)
# Creative Commons license names by abbreviation.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Creative Commons versions, each with the name of its jurisdiction-neutral variant.
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
# Maps the non-SPDX names above to the SPDX identifiers that they cover.
_SPDX_IDENTIFIERS = {
    "BSD": ("BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"),
    "All-Rights-Reserved": (),
}


def load_common_notices(spark: SparkSession) -> DataFrame:
    """Return the built-in notices as `family`, `license` and `notice` columns. A license can have several notices."""
    rows = list(_NOTICES)
    for identifier, (name, version, date) in _GNU_LICENSES.items():
        templates = _GNU_NAME_TEMPLATES + (
            _GNU_DOCUMENT_HEADERS
            if identifier.startswith("GFDL")
            else _GNU_SOFTWARE_HEADERS
        )
        rows += [
            ("GNU", identifier, template.format(name=name, version=version, date=date))
            for template in templates
        ]
    for version, scope in _CREATIVE_COMMONS_VERSIONS.items():
        for terms, name in _CREATIVE_COMMONS_LICENSES.items():
            title = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            variants = (
                f"CC {terms} {version}",
                f"Creative Commons {title} {version} {scope}",
            )
            for notice in (
                *variants,
                f"creativecommons.org/licenses/{terms.lower()}/{version}",
            ):
                rows.append(("CC", f"CC-{terms}-{version}", notice))
    spdx_licenses = {
        (family, identifier)
        for family, name, _ in rows
        for identifier in _SPDX_IDENTIFIERS.get(name, [name])
    }
    rows += [
        (family, identifier, f"SPDX-License-Identifier: {identifier}")
        for family, identifier in sorted(spdx_licenses)
    ]
    column_names = ("family", "license", "notice")
    notices_df = spark.tvf.explode(
        from_json(lit(json.dumps(rows)), "array<array<string>>")
    )
    return notices_df.select(
        *(col("col")[index].alias(name) for index, name in enumerate(column_names))
    )


def read_license_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Read full license texts as notices from a directory with one file per license, such as `Apache-2.0.txt`.

    `license` comes from the file name, and `family` from its prefix before the first hyphen. All GNU licenses share
    the `GNU` family.
    """
    name = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    prefix = substring_index(name, "-", 1)
    family = when(
        prefix.isin({identifier.split("-")[0] for identifier in _GNU_LICENSES}), "GNU"
    ).otherwise(prefix)
    texts_df = spark.read.text(directory, wholetext=True)
    return texts_df.select(
        family.alias("family"), name.alias("license"), col("value").alias("notice")
    )
