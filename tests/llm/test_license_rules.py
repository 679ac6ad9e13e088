"""License notices in the wordings that files and pages commonly carry."""

import pytest

from slabstat.llm import licenses

GNU_HEADER = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {name}General Public License as published by
 * the Free Software Foundation{text} of the License, or
 * (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

NOTICES = {
    # A version joined to the name
    "GPLv3": "gpl-3", "GPLv2+": "gpl-2", "LGPLv3": "lgpl-3", "LGPLv2.1": "lgpl-2", "AGPLv3": "agpl-3", "MPLv2": "mpl-2",
    "License: EPLv2": "epl-2", "GPL3": "gpl-3",
    # No version
    "It has a BSD license.": "bsd", "Governed by a BSD-style license": "bsd", "licensed under the GPL": "gpl",
    "under the GNU Lesser General Public License": "lgpl", "the Apache License": "apache", "Mozilla Public License": "mpl",
    "licensed under the BSD 3-Clause \"New\" or \"Revised\" License": "bsd-3-clause",
    # Standard headers
    GNU_HEADER.format(name="", text=", either version 3"): "gpl-3",
    GNU_HEADER.format(name="", text="; either version 2"): "gpl-2",
    GNU_HEADER.format(name="Lesser ", text="; either version 2.1"): "lgpl-2",
    GNU_HEADER.format(name="Affero ", text=", either version 3"): "agpl-3",
    "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": "mpl-2",
    # Texts of licenses
    f"{MIT}, subject to the following conditions:": "mit",
    f"{MIT}.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"": "mit-0",
    MIT.replace("to deal\nin", "to deal\nwith"): "ncsa",
    MIT.replace("this software", "the Font Software"): "ofl-1",
    MIT.replace("any person", "any person or organization"): "boost-1",
    "Redistribution and use in source and binary forms are permitted": "bsd",
    f"{BSD}\nTHIS SOFTWARE IS PROVIDED BY": "bsd-2-clause",
    f"{BSD}3. Neither the name of the copyright holder nor": "bsd-3-clause",
    f"{BSD}3. All advertising materials mentioning features": "bsd-4-clause",
    f"{BSD}3. All advertising materials mentioning features or use of this software must display the following "
    'acknowledgment: "This product includes software developed by the OpenSSL Project': "openssl",
    f"{BSD}3. The end-user documentation included with the redistribution, if any": "apache-1",
    f'{BSD}3. The name "PHP" must not be used': "php-3",
    f"{ISC}, provided that the above copyright notice": "isc",
    f"{ISC}.\n\nTHE SOFTWARE IS PROVIDED": "0bsd",
    "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, "
    "and without a written agreement is hereby granted": "postgresql",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable": "zlib",
    # Words that are no license
    "FreeBSD and BSD sockets, written in Python 3; permission granted. The general public may use it for free.": "",
}


@pytest.fixture(scope="module")
def labels(spark):
    table = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    found = {row.doc_id: row.labels for row in licenses.license_report(table).collect()}
    return {text: found[i] for i, text in enumerate(NOTICES)}


@pytest.mark.parametrize("text", NOTICES)
def test_notice_has_its_label(labels, text):
    assert labels[text] == NOTICES[text]
