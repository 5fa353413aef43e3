"""Patterns for sites that training data is better off without.

The phrases are written by hand, topic by topic, from wording that such sites commonly
have in their addresses. They aren't copied from a published list.
"""

from __future__ import annotations

#: Phrases that mark a URL wherever they stand.
ANYWHERE = {
    "gambling": """casino, casinos, slots online, online slots, slot machines, roulette, blackjack, baccarat, poker online, online poker,
        free spins, free bets, free bet, sports betting, sportsbook, bookmaker, bookmakers, bet online, betting tips, jackpot, jackpots,
        sportwetten, apuestas, paris sportifs, tragamonedas, spielautomaten""",
    "adult": """porn, porno, pornos, pornhub, xxx, xnxx, xvideos, hentai, nsfw, sex cam, sex cams, sex chat, sex shop, sex video, sex videos,
        live sex, live cams, cam girls, webcam girls, escort girls, milf, milfs, nude girls, camgirl, onlyfans leaks""",
    "medicine without prescription": """viagra, cialis, levitra, kamagra, sildenafil, tadalafil, xanax, tramadol, phentermine, ambien,
        no prescription, without prescription, buy meds, cheap meds, online pharmacy, canadian pharmacy, diet pill, weight loss pill,
        male enhancement, penis enlargement, anabolic steroids, buy steroids, potenzmittel""",
    "loans and quick money": """payday loan, payday loans, instant loan, instant loans, fast cash, quick cash, easy money, get rich, make money fast,
        earn money online, free money, bad credit loans, binary options, forex signals, bitcoin doubler, crypto giveaway, free bitcoin,
        sofortkredit, kredit ohne schufa""",
    "counterfeits": """replica watches, replica watch, replica handbags, replica bags, fake rolex, fake id, fake ids, fake passport, fake diploma, buy diploma,
        cheap jerseys, cheap oakleys, louis vuitton outlet, ugg outlet""",
    "copied software and films": """warez, serial key, serial keys, cracked software, crack download, nulled, torrent download,
        free movies online, watch free movies, putlocker, 123movies, thepiratebay, pirate bay""",
    "spam": """link farm, buy backlinks, cheap backlinks, buy followers, buy likes, free followers, free iphone, free gift card, free gift cards,
        free vbucks, free robux, claim prize, you won, essay writing service, buy essay, buy essays, article spinner""",
    "malware": "account hacker, password hacker, ddos for hire, buy botnet",
}
#: Phrases that mark a site if its host has them; in paths they are often harmless, as in "/adult-social-care".
IN_HOST = {
    "advertising and tracking": """ad, ads, adserver, ad server, adservice, adclick, ad click, adtrack, adtracker, adtech, popunder, popads, doubleclick,
        googlesyndication, clicktrack, click track, affiliates""",
    "gambling": "bet, bets, betting, wetten, lotto, lottery, slots, poker, bingo, gambling",
    "adult": "adult, sex, sexy, nude, erotic, erotik, fetish, cams, escort, escorts, hookup, hookups, nudes",
    "medicine and loans": "pills, pharmacy, meds, steroids, loans, replica, replicas",
    "spam, malware and copied software": "spam, malware, phishing, spyware, adware, botnet, stresser, booter, keygen, keygens",
}

#: The beginning of a URL up to a word in its host. Public bodies use some of these words too, and are left alone.
HOST = r"\A(?![^/]*\.(?:gov|edu|ac|nhs|police)\b)[^/]*"


def spellings(phrase: str, before: str = "") -> list[tuple[str, str, str]]:
    """Patterns for a phrase with hyphens and in one word."""
    words = phrase.split()
    return [("block", text, rf"{before}\b{regex}\b") for text, regex in dict([(phrase, "-".join(words)), ("".join(words),) * 2]).items()]


def phrases(topics: dict[str, str]) -> list[str]:
    return [" ".join(phrase.split()) for text in topics.values() for phrase in text.split(",")]


#: Verdict, words that every match has, and regular expression.
PATTERNS = sorted({p for phrase in phrases(ANYWHERE) for p in spellings(phrase)} | {p for phrase in phrases(IN_HOST) for p in spellings(phrase, HOST)})
