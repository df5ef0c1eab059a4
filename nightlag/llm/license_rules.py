"""License notice signatures, in priority order.

A signature is a regular expression over lowercase words joined by single spaces, so punctuation and line
breaks are ignored: "GPL-2.0" normalizes to ``gpl 2 0``. Its first word is a literal used as the lookup keyword.
``~N`` matches up to N arbitrary words.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A detection rule: a license label, its signature, and the confidence of a match, from 0 to 1."""

    label: str
    signature: str
    confidence: float

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.+-]+", self.label) or "'" in self.signature:
            raise ValueError(
                f"a label is one word, and a signature has no quotes: {self}"
            )
        if not re.match(r"[^\W_]+( |\( |$)", self.signature):
            raise ValueError(f"a signature starts with a plain word: {self}")

    @property
    def keyword(self) -> str:
        """The word that every match starts with."""
        return re.match(r"\w+", self.signature).group()

    @property
    def pattern(self) -> str:
        """The signature as a Java regex that matches whole words, anchored at the start of the input."""
        return (
            "^(?:"
            + re.sub(r" ~(\d+)", r"(?: [^ ]++){0,\1}?", self.signature)
            + ")(?= |\\z)"
        )


def _parse_rules(confidence: float, table: str) -> tuple[Rule, ...]:
    return tuple(
        Rule(*line.split(maxsplit=1), confidence) for line in table.strip().splitlines()
    )


IDENTIFIER_RULES = _parse_rules(
    1.0,
    """
    agpl-3.0-or-later  spdx license identifier agpl 3 0 or later
    agpl-3.0           spdx license identifier agpl 3 0( only)?
    lgpl-3.0-or-later  spdx license identifier lgpl 3 0 or later
    lgpl-3.0           spdx license identifier lgpl 3 0( only)?
    lgpl-2.1-or-later  spdx license identifier lgpl 2 1 or later
    lgpl-2.1           spdx license identifier lgpl 2 1( only)?
    gpl-3.0-or-later   spdx license identifier gpl 3 0 or later
    gpl-3.0            spdx license identifier gpl 3 0( only)?
    gpl-2.0-or-later   spdx license identifier gpl 2 0 or later
    gpl-2.0            spdx license identifier gpl 2 0( only)?
    apache-2.0         spdx license identifier apache 2 0
    mit-0              spdx license identifier mit 0
    mit                spdx license identifier mit
    bsd-2-clause       spdx license identifier bsd 2 clause
    bsd-3-clause       spdx license identifier bsd 3 clause
    0bsd               spdx license identifier 0bsd
    isc                spdx license identifier isc
    mpl-2.0            spdx license identifier mpl 2 0
    epl-2.0            spdx license identifier epl 2 0
    bsl-1.0            spdx license identifier bsl 1 0
    cc0                spdx license identifier cc0 1 0
    unlicense          spdx license identifier unlicense
    zlib               spdx license identifier zlib
""",
)

# Wording from the license texts and their standard file headers.
LICENSE_TEXT_RULES = _parse_rules(
    0.95,
    """
    agpl-3.0-or-later  gnu affero general public licen[sc]e ~8 either version 3 ~8 any later version
    lgpl-3.0-or-later  gnu lesser general public licen[sc]e ~8 either version 3 ~8 any later version
    lgpl-2.1-or-later  gnu lesser general public licen[sc]e ~8 either version 2 1 ~8 any later version
    lgpl-2.0-or-later  gnu library general public licen[sc]e ~8 either version 2 ~8 any later version
    gpl-3.0-or-later   gnu general public licen[sc]e ~8 either version 3 ~8 any later version
    gpl-2.0-or-later   gnu general public licen[sc]e ~8 either version 2 ~8 any later version
    gpl-3.0            gnu general public licen[sc]e as published by the free software foundation version 3
    gpl-2.0            gnu general public licen[sc]e as published by the free software foundation version 2
    gpl-3.0            version 3 of the gnu general public licen[sc]e
    gpl-2.0            version 2 of the gnu general public licen[sc]e
    gfdl               permission is granted to copy distribute and or modify this document
    apache-2.0         licensed to the apache software foundation( asf)? under one or more contributor
    apache-1.1         includes software developed by the apache software foundation
    mit                permission is hereby granted free of charge to any person obtaining a copy
    bsl-1.0            permission is hereby granted free of charge to any person or organization obtaining
    ofl                permission is hereby granted free of charge to any person obtaining a copy of the font software
    unicode            permission is hereby granted free of charge to any person obtaining a copy of the unicode data
    ncsa               permission is hereby granted free of charge ~20 to deal with the software without restriction
    isc                permission to use copy modify and( or)? distribute this software ~8 is hereby granted provided
    0bsd               permission to use copy modify and or distribute this software ~8 is hereby granted
    postgresql         permission to use copy modify and distribute this software ~10 without a written agreement
    hpnd               permission to use copy modify and distribute this software and its documentation
    bsd-4-clause       redistribution and use in source and binary forms ~80 all advertising materials mentioning
    bsd-3-clause       redistribution and use in source and binary forms ~80 (neither the names?|name of the author)
    bsd-2-clause       redistribution and use in source and binary forms ~45 redistributions in binary form must
    bsd                redistribution and use in source and binary forms
    zlib               altered source versions must be plainly marked as such
    unlicense          free and unencumbered software released into the public domain
    mpl-2.0            source code form is subject to the terms of the mozilla public licen[sc]e( v 2 0)?
    cc0                waived all copyright and related or neighbou?ring rights
    cc0                dedicated all copyright and related and neighbou?ring rights ~6 public domain
    fsfap              copying and distribution of this file with or without modification are permitted in any medium
    beerware           buy me a beer in return
    json               software shall be used for good not evil
    openssl            includes software developed by the openssl project
    perl               same terms as perl( 5)? itself
    classpath-exception  copyright holders of this library give you permission to link this library with independent
""",
)

URL_RULES = _parse_rules(
    0.9,
    """
    cc-by-nc-nd        creativecommons org licenses by nc nd
    cc-by-nc-sa        creativecommons org licenses by nc sa
    cc-by-nc           creativecommons org licenses by nc
    cc-by-nd           creativecommons org licenses by nd
    cc-by-sa           creativecommons org licenses by sa
    cc-by              creativecommons org licenses by
    cc0                creativecommons org publicdomain zero
    public-domain      creativecommons org publicdomain mark
    apache-2.0         apache org licenses license 2 0
    agpl               gnu org licenses agpl
    lgpl               gnu org licenses lgpl
    gpl-3.0            gnu org licenses gpl 3 0
    gpl-2.0            gnu org licenses( old licenses)? gpl 2 0
    gfdl               gnu org (licenses|copyleft) fdl
    mit                opensource org licenses? mit
    isc                opensource org licenses? isc
    mpl-2.0            mozilla org( en us)? mpl 2 0
    epl-2.0            eclipse org legal epl (2 0|v20)
    epl-1.0            eclipse org legal epl v10
    bsl-1.0            boost org license 1 0
    odbl               opendatacommons org licenses odbl
    unlicense          unlicense org
    wtfpl              wtfpl net
""",
)

VERSIONED_NAME_RULES = _parse_rules(
    0.85,
    """
    agpl-3.0           gnu affero general public licen[sc]e( agpl)? (version |v ?)3( 0)?
    agpl-3.0           agpl (version |v ?)?3( 0)?
    agpl-3.0           agplv3
    lgpl-3.0           gnu lesser general public licen[sc]e( lgpl)? (version |v ?)3( 0)?
    lgpl-2.1           gnu lesser general public licen[sc]e( lgpl)? (version |v ?)2 1
    lgpl-2.0           gnu library general public licen[sc]e (version |v ?)2( 0)?
    lgpl-3.0           lgpl (version |v ?)?3( 0)?
    lgpl-2.1           lgpl (version |v ?)?2 1
    lgpl-3.0           lgplv3
    lgpl-2.1           lgplv2 1
    gpl-3.0-or-later   gnu general public licen[sc]e( gpl)? (version |v ?)3( 0)? or( any)? (later|newer|higher)
    gpl-2.0-or-later   gnu general public licen[sc]e( gpl)? (version |v ?)2( 0)? or( any)? (later|newer|higher)
    gpl-3.0            gnu general public licen[sc]e( gpl)? (version |v ?)3( 0)?
    gpl-2.0            gnu general public licen[sc]e( gpl)? (version |v ?)2( 0)?
    gpl-1.0            gnu general public licen[sc]e( gpl)? (version |v ?)1( 0)?
    gpl-3.0-or-later   gpl (version |v ?)?3( 0)? or( any)? (later|newer|higher)
    gpl-2.0-or-later   gpl (version |v ?)?2( 0)? or( any)? (later|newer|higher)
    gpl-3.0            gpl (version |v ?)?3( 0)?
    gpl-2.0            gpl (version |v ?)?2( 0)?
    gpl-3.0-or-later   gplv3 or( any)? (later|newer|higher)
    gpl-2.0-or-later   gplv2 or( any)? (later|newer|higher)
    gpl-3.0            gplv3
    gpl-2.0            gplv2
    gfdl-1.3           gnu free documentation licen[sc]e (version |v ?)1 3
    gfdl-1.2           gnu free documentation licen[sc]e (version |v ?)1 2
    apache-2.0         apache( software)? licen[sc]e (version |v ?)?2( 0)?
    apache-1.1         apache( software)? licen[sc]e (version |v ?)?1 1
    apache-2.0         apache v?2( 0)? licen[sc]ed?
    bsd-4-clause       bsd (4|four) clause
    bsd-3-clause       bsd (3|three) clause
    bsd-2-clause       bsd (2|two) clause
    bsd-3-clause       3 clause bsd( licen[sc]e)?
    bsd-2-clause       2 clause bsd( licen[sc]e)?
    bsd-3-clause       modified bsd licen[sc]e
    bsd-3-clause       revised bsd licen[sc]e
    bsd-2-clause       simplified bsd licen[sc]e
    bsd-2-clause       freebsd licen[sc]e
    0bsd               bsd zero clause
    mit-0              mit no attribution
    mpl-2.0            mozilla public licen[sc]e (version |v ?)?2 0
    mpl-1.1            mozilla public licen[sc]e (version |v ?)?1 1
    mpl-2.0            mpl v?2 0
    mpl-1.1            mpl v?1 1
    epl-2.0            eclipse public licen[sc]e (version |v ?)?2 0
    epl-1.0            eclipse public licen[sc]e (version |v ?)?1 0
    epl-2.0            epl v?2 0
    eupl-1.2           eupl (version |v ?)?1 2
    eupl-1.1           eupl (version |v ?)?1 1
    cddl-1.1           cddl (version |v ?)?1 1
    cddl-1.0           cddl (version |v ?)?1 0
    artistic-2.0       artistic licen[sc]e (version |v ?)?2 0
    artistic-1.0       artistic licen[sc]e (version |v ?)?1 0
    afl-3.0            academic free licen[sc]e( afl)? (version |v ?)?3 0
    osl-3.0            open software licen[sc]e( osl)? (version |v ?)?3 0
    ecl-2.0            educational community licen[sc]e (version |v ?)?2 0
    ofl-1.1            sil open font licen[sc]e (version |v ?)?1 1
    lppl-1.3           latex project public licen[sc]e ~2 (version |v ?)1 3[abc]?
    cecill-2.1         cecill (version |v ?)?2 1
    busl-1.1           business source licen[sc]e (version |v ?)?1 1
    elastic-2.0        elastic licen[sc]e (version |v ?)?2( 0)?
    mulanpsl-2.0       mulan (psl|permissive software licen[sc]e) (version |v ?)?2
    cc-by-nc-nd        cc by nc nd
    cc-by-nc-sa        cc by nc sa
    cc-by-nc           cc by nc
    cc-by-nd           cc by nd
    cc-by-sa           cc by sa
    cc-by              cc by [1-4] [05]
    cc-by-nc-nd        creative commons attribution non ?commercial no ?deriv(s|atives?)
    cc-by-nc-sa        creative commons attribution non ?commercial share ?alike
    cc-by-nc           creative commons attribution non ?commercial
    cc-by-nd           creative commons attribution no ?deriv(s|atives?)
    cc-by-sa           creative commons attribution share ?alike
    cc-by              creative commons attribution
    cc-by-nc           creative commons namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)
    cc-by-sa           creative commons namensnennung weitergabe unter gleichen bedingungen
    cc-by              creative commons namensnennung
    cc-by-nc           creative commons (attribution|paternité) pas d[ ’]utilisation commerciale
    cc-by-sa           creative commons (attribution|paternité) partage dans les mêmes conditions
    cc-by-nc           creative commons (atribución|reconocimiento) no ?comercial
    cc-by-sa           creative commons (atribución|reconocimiento) compartir ?igual
    cc-by              creative commons (atribución|reconocimiento|paternité)
    cc0                creative commons (zero|cc0)
    cc0                cc0 (1 0|licen[sc]e|public domain)
""",
)

RESTRICTION_RULES = _parse_rules(
    0.7,
    """
    all-rights-reserved  all rights reserved
    all-rights-reserved  alle rechte vorbehalten
    all-rights-reserved  tous droits r[eéÉ]serv[eéÉ]s
    all-rights-reserved  todos los derechos reservados
    all-rights-reserved  reservados todos los derechos
    all-rights-reserved  todos os direitos reservados
    all-rights-reserved  tutti i diritti( sono)? riservati
    all-rights-reserved  alle rechten voorbehouden
    proprietary        proprietary and confidential
    proprietary        confidential and proprietary
    proprietary        unauthorized (copying|reproduction|distribution) ~12 (is|are)( strictly)? prohibited
    proprietary        reproduced ~25 without( the)?( prior| express)* written (permission|consent)
    proprietary        end user licen[sc]e agreement
    non-commercial     non commercial (use|purposes) only
    non-commercial     noncommercial (use|purposes) only
    non-commercial     commercial use is( strictly)? (prohibited|forbidden|not (permitted|allowed))
    research-only      research (use|purposes) only
    no-redistribution  redistribution is( strictly)? (prohibited|forbidden|not (permitted|allowed))
    no-training        text and data mining ~8 (reserved|prohibited|not permitted)
""",
)

NAME_RULES = _parse_rules(
    0.6,
    """
    agpl               gnu affero( general public licen[sc]e| gpl)
    agpl               affero general public licen[sc]e
    lgpl               gnu (lesser|library) (general )?public licen[sc]e
    lgpl               lesser general public licen[sc]e
    lgpl               gnu lgpl
    gpl                gnu gpl
    gpl                gnu (general public licence|public licen[sc]e)
    gpl                licence publique générale gnu
    gpl                licencia pública general( de)? gnu
    gfdl               gnu (free documentation licen[sc]e|fdl)
    apache             apache (software licen[sc]e|licence|licensed|lizenz)
    mit                mit (licence|licensed|style licen[sc]e)
    mit                expat licen[sc]e
    mit                licencia mit
    bsd                bsd( style)? licen[sc]ed?
    isc                isc licen[sc]e
    mpl                mozilla public licen[sc]e
    epl                eclipse public licen[sc]e
    bsd-3-clause       eclipse distribution licen[sc]e
    cpl                common public licen[sc]e
    cddl               common development and distribution licen[sc]e
    eupl               european union public licen[sc]e
    bsl-1.0            boost software licen[sc]e
    zlib               zlib( libpng)? licen[sc]e
    psf                python software foundation licen[sc]e
    php                php licen[sc]e
    ruby               ruby licen[sc]e
    postgresql         postgresql licen[sc]e
    openssl            openssl licen[sc]e
    x11                x11 licen[sc]e
    ncsa               ncsa open source licen[sc]e
    ms-pl              microsoft public licen[sc]e
    ms-rl              microsoft reciprocal licen[sc]e
    apsl               apple public source licen[sc]e
    ipl                ibm public licen[sc]e
    npl                netscape public licen[sc]e
    zpl                zope public licen[sc]e
    upl                universal permissive licen[sc]e
    sspl               server side public licen[sc]e
    afl                academic free licen[sc]e
    ofl                sil open font licen[sc]e
    lppl               latex project public licen[sc]e
    w3c                w3c (software|document)( and document)?( notice and)? licen[sc]e
    cecill             cecill( [bc])? licen[sc]e
    blueoak            blue oak model licen[sc]e
    polyform           polyform (noncommercial|shield|small business|strict|perimeter)
    hippocratic        hippocratic licen[sc]e
    commons-clause     commons clause
    openrail           creativeml open ?rail( m)?
    openrail           openrail( m)? licen[sc]e
    odbl               open database licen[sc]e
    odc-by             open data commons attribution licen[sc]e
    pddl               public domain dedication and licen[sc]e
    cdla               community data licen[sc]e agreement
    ogl                open government licen[sc]e
    etalab             licence ouverte
    dl-de              datenlizenz deutschland
    free-art           licence art libre
    wtfpl              wtfpl
    beerware           beer ware licen[sc]e
    unlicense          released under the unlicense
    public-domain      released (in|into|to) the public domain
    public-domain      placed (in|into) the public domain
    public-domain      dedicated to the public domain
""",
)

# Unversioned names of the four most common license families. Reports count every mention of these.
FAMILY_NAME_RULES = _parse_rules(
    0.6,
    """
    gpl                gnu general public license
    apache             apache license
    cc-by              cc by
    mit                mit license
""",
)

RULES = (
    IDENTIFIER_RULES
    + LICENSE_TEXT_RULES
    + URL_RULES
    + VERSIONED_NAME_RULES
    + RESTRICTION_RULES
    + NAME_RULES
    + FAMILY_NAME_RULES
)
